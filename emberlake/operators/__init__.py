"""Skew-resistant DataFrame operators that stay balanced when one key holds most of the rows."""

"""Test suite for the library. Tests that use the sample datasets read them from ``TEST_DATA_DIR``."""

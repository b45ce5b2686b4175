"""Test address entity resolution. The misspelt addresses are synthetic."""

import random
from collections import Counter, defaultdict
from string import ascii_lowercase

from emberlake.analytics.places import resolve_places
from emberlake.queries import places
from tests.building import collect_as_map, staging
from tests.comparing import run_sql


def at(address: str, metres_north: float | None, incidents: int = 1) -> list[dict]:
    coordinates = (
        {}
        if metres_north is None
        else {"latitude": 33.2 + metres_north / 111_195, "longitude": -41.5}
    )
    return [{"address": address, **coordinates}] * incidents


def test_merges_spelling_variants_but_not_neighbouring_addresses(spark):
    street_address = "120 Ébrane St"
    intersection = "Oakwood Ave/Elmhurst St"
    cases = {
        street_address: (0, street_address, "preferred"),
        '120  EBRANE Street (rear) - ask for "Sam"': (3, street_address, "variant"),
        "120 Ebarne St": (8, street_address, "misspelt"),
        "120 Ebrne St": (None, street_address, "misspelt"),
        "102 Ebrane St": (0, street_address, "misspelt"),
        "122 Ebrane St": (15, "122 Ebrane St", "preferred"),
        "120 Ebrano St": (4000, "120 Ebrano St", "preferred"),
        intersection: (500, intersection, "preferred"),
        "elmhurst street / oakwood avenue": (500, intersection, "variant"),
    }
    rows = [
        row
        for address, (metres_north, _, _) in cases.items()
        for row in at(address, metres_north)
    ]
    rows += at(street_address, 0, incidents=9) + at(intersection, 500)
    result = collect_as_map(
        resolve_places(staging(spark, rows)), "address", "place_address", "match"
    )
    assert result == {
        address: (place, match) for address, (_, place, match) in cases.items()
    }


def test_does_not_merge_different_numbers_ranges_or_distant_matches(spark):
    distinct_addresses = {
        **{"12 3rd St": 0, "1 23rd St": 5_000, "123rd St": None},
        **{
            "100 - 120 Oak St": 20_000,
            "100 - 104 Harbor Blvd": 30_000,
            "100 - 110 Elm St": None,
        },
        **{
            "5 Mill Rd": 40_000,
            "5 MILL ROAD": 60_000,
            "7 Elm": 70_000,
            "7 Elk": 70_050,
        },
    }
    variants = {
        "100-120 Oak Street - rear": (20_000, "100 - 120 Oak St"),
        "7 Eml": (70_000, "7 Elm"),
    }
    rows = [
        row
        for address, metres_north in distinct_addresses.items()
        for row in at(address, metres_north, 3 if address == "7 Elm" else 2)
    ]
    rows += [
        row
        for address, (metres_north, _) in variants.items()
        for row in at(address, metres_north)
    ]
    result = collect_as_map(
        resolve_places(staging(spark, rows)), "address", "place_address"
    )
    assert result == {
        **{address: address for address in distinct_addresses},
        **{address: place for address, (_, place) in variants.items()},
    }


def test_long_addresses_are_compared_without_truncation(spark):
    prefix = "".join(random.Random(1).choices(ascii_lowercase, k=100_000))
    suffixes = {"gate": "gate", "gaet": "gate", "door": "door"}
    rows = [row for suffix in [*suffixes, "gate"] for row in at(prefix + suffix, 0)]
    result = collect_as_map(
        resolve_places(staging(spark, rows)), "address", "place_address"
    )
    assert {address[-4:]: place[-4:] for address, place in result.items()} == suffixes


def add_typo(text: str, rng: random.Random) -> str:
    index = rng.randrange(len(text) - 1)
    letter = rng.choice(ascii_lowercase)
    first, second = text[index : index + 2]
    replacement = rng.choice(
        [second, second + first, letter + second, first + letter + second]
    )
    return text[:index] + replacement + text[index + 2 :]


def test_resolves_injected_typos_without_merging_distinct_addresses(spark):
    rng, rows, expected = random.Random(5), [], {}
    for street_index in range(30):
        street = "".join(rng.choices(ascii_lowercase, k=9)).title()
        for house_number in range(100, 130):
            address = f"{house_number} {street} Rd"
            metres_north = street_index * 700 + house_number * 12
            misspelt = f"{house_number} {add_typo(street, rng)} Road"
            rows += at(address, metres_north, 3) + at(
                misspelt, rng.choice([None, metres_north + rng.uniform(-20, 20)])
            )
            expected |= {address: address, misspelt: address}
    result = collect_as_map(
        resolve_places(staging(spark, rows)), "address", "place_address"
    )
    assert result == expected


def test_maps_each_address_to_one_place_and_preserves_incident_counts(
    spark, awkward_dataset, like_a_cluster
):
    counts_sql = (
        "SELECT address, count(*) FROM staged_incidents WHERE address <> '' GROUP BY 1"
    )
    expected_counts = dict(run_sql(awkward_dataset, counts_sql))
    resolved_df = places.address_entity_resolution(spark, awkward_dataset)
    result = collect_as_map(
        resolved_df,
        "address",
        "place_address",
        "incidents",
        "place_incidents",
        "place_spellings",
    )
    spellings_by_place = defaultdict(Counter)
    for address, (place, *_) in result.items():
        spellings_by_place[place][address] = expected_counts[address]
    assert set(result) == set(expected_counts)
    for place, spellings in spellings_by_place.items():
        assert spellings[place] == max(spellings.values())
        assert all(
            result[a] == (place, count, spellings.total(), len(spellings))
            for a, count in spellings.items()
        )

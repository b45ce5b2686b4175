"""Entity resolution for addresses: map spelling variants to physical places.

1. Normalize case, accents, whitespace, punctuation, appended notes, spelled-out street types and cross-street
   order, none of which distinguish places. Addresses with the same canonical *form* are one place unless
   their coordinates are far apart. Separators between numbers are preserved in the form.
2. Forms within one edit (a deletion, insertion, substitution or transposition) become equal when one character
   is deleted from either or both. These deletions serve as blocking keys, and the most frequent form in each block
   is treated as the correct spelling. The cost therefore scales with the number of forms, not pairs of forms.
3. Use coordinates and house numbers to decide whether a similar form is a misspelling or a neighboring address.
4. Link each form only to its best match, so a misspelling cannot merge two distinct places. Links are resolved
   transitively with connected components.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from emberlake.analytics.addresses import most_frequent, filter_known_addresses
from emberlake.functions import geo
from emberlake.operators.components import with_component
from emberlake.operators.joins import lookup_join
from emberlake.operators.reshape import with_column_evaluated_once
from emberlake.runtime.scratch import materialize

# Full street type names mapped to their standard abbreviations.
STREET_TYPES = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PLACE": "PL",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
}
# Accented uppercase letters and full-width digits, and their ASCII equivalents.
_ASCII_FOLDING = (
    "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ０１２３４５６７８９",
    "AAAAAACEEEEIIIINOOOOOOUUUUY0123456789",
)

# Maximum distance between two spellings when their house numbers match, and when a typo has changed the number.
SAME_PLACE_RADIUS_M = 100.0
SAME_POINT_RADIUS_M = 1.0
# A spelling farther than this from its form's most frequent point is a different place with the same name.
DISTINCT_PLACE_DISTANCE_M = 1_000.0
# Below this length, one edit changes so much of the text that a match also requires near-identical coordinates.
MIN_FUZZY_MATCH_LENGTH = 6

# A dash starts a note only after a complete address: a word that follows a number or an intersection's slash.
_DASHED_NOTE = r"(?s)\A((?>[^\p{N}/]*+.*?\p{L}{2}).*?)\s-\s.*+"
_BRACKETED_NOTE = r"\([^()]*+\)"
_AREA_CELL_DEGREES = 0.01
_POINT_CELL_DEGREES = 0.00002


def _normalize_address(address: Column) -> Column:
    """Strip notes from the address, convert it to uppercase and apply ASCII folding."""
    stripped = regexp_replace(address, rf"{_BRACKETED_NOTE}|\p{{M}}", "")
    return translate(
        upper(regexp_replace(stripped, _DASHED_NOTE, "$1")), *_ASCII_FOLDING
    )


def _parse_streets(address: Column) -> Column:
    """Split an address into alphanumeric cross streets with abbreviated street types. "1/2" is not an intersection.

    Adjacent numbers are separated by a dash, so "12 3rd" and "1 23rd" stay distinct.
    """
    for street_type, abbreviation in STREET_TYPES.items():
        address = regexp_replace(address, rf"\b{street_type}\b", abbreviation)
    dashed = regexp_replace(address, r"(?<=\b\d)/(?=\d\b)|[^\p{L}\p{N}/]++", "-")
    return split(regexp_replace(dashed, r"(?<!\d)-|-(?!\d)", ""), "/")


def _with_canonical_form(spellings: DataFrame) -> DataFrame:
    parsed = spellings.withColumn(
        "words", _normalize_address(col("address"))
    ).withColumn("streets", _parse_streets(col("words")))
    canonical_form = array_join(sort_array("streets"), "")
    return parsed.select(
        *spellings.columns,
        coalesce(nullif(canonical_form, lit("")), "address").alias("form"),
        array_join("streets", "").alias("as_written"),
        array_join(regexp_extract_all("words", lit(r"(\d++(?:[A-Z]\b)?)")), " ").alias(
            "numbers"
        ),
    )


def _sum_incidents(count_col: str) -> Column:
    return F.sum(count_col).alias("incidents")


def _most_frequent_position() -> Column:
    """Return an aggregate expression for the ``position`` struct with the highest incident count."""
    return F.max("position").alias("position")


def _aggregate_spellings(staging: DataFrame) -> DataFrame:
    point = when(geo.is_located(), struct("latitude", "longitude")).alias("point")
    point_counts = filter_known_addresses(staging).groupBy("address", point).count()
    position = when(
        col("point").isNotNull(), struct("count", "point.latitude", "point.longitude")
    )
    by_address = point_counts.withColumn("position", position).groupBy("address")
    return _with_canonical_form(
        by_address.agg(_sum_incidents("count"), _most_frequent_position())
    )


def _grid_cell_id(cell_degrees: float) -> Column:
    indexes = (
        floor(col(f"position.{axis}") / cell_degrees)
        for axis in ("latitude", "longitude")
    )
    return when(col("position").isNotNull(), xxhash64(*indexes))


def _split_distant_spellings(spellings: DataFrame) -> DataFrame:
    """Assign a separate form, one per area cell, to spellings far from their form's most frequent point."""
    top_points = materialize(
        spellings.groupBy("form").agg(F.max("position").alias("usual")), "usual_points"
    )
    area_id = when(
        geo.distance_m(col("position"), col("usual")) > DISTINCT_PLACE_DISTANCE_M,
        _grid_cell_id(_AREA_CELL_DEGREES),
    )
    return (
        lookup_join(spellings, top_points, ["form"])
        .withColumn("form", concat_ws("@", "form", area_id))
        .drop("usual")
    )


def _with_deletion_hashes(forms: DataFrame) -> DataFrame:
    """Add ``deletions``: fingerprints of ``as_written`` itself and of each variant with one ``character`` deleted.

    A fingerprint is the XOR of the length and the hashes of all character bigrams. A deletion changes
    only three of those hashes, so the cost stays linear even for long text such as a pasted note.
    """
    characters = col("characters")
    base_hash = col("all_pairs")
    length = size("characters")

    def hash_bigram(left_index: Column, right_index: Column) -> Column:
        return xxhash64(characters[left_index], characters[right_index])

    def build_deletion(index: Column) -> Column:
        deltas = (
            hash_bigram(index - 1, index),
            hash_bigram(index, index + 1),
            hash_bigram(index - 1, index + 1),
            length - 1,
        )
        deletion_hash = reduce(
            lambda acc, delta: acc.bitwiseXOR(delta), deltas, base_hash
        )
        fingerprint = when(index == 0, base_hash.bitwiseXOR(length)).otherwise(
            deletion_hash
        )
        return struct(
            characters[index].alias("character"), fingerprint.alias("fingerprint")
        )

    indexes = sequence(lit(0), length - 2)
    bigram_xor = aggregate(
        indexes,
        lit(0).cast("bigint"),
        lambda acc, i: acc.bitwiseXOR(hash_bigram(i, i + 1)),
    )
    padded = with_column_evaluated_once(
        forms, "characters", split(concat(lit(" "), "as_written", lit(" ")), "")
    )
    return with_column_evaluated_once(padded, "all_pairs", bigram_xor).withColumn(
        "deletions", transform(indexes, build_deletion)
    )


def _generate_blocking_keys(forms: DataFrame) -> DataFrame:
    """Return each form's ``id`` with its blocking keys (``meeting``): a deletion hashed with one of three contexts.

    House numbers alone match spellings without coordinates. Adding the area matches those that share a name with a
    more frequent address elsewhere. The exact location catches typos in the house number itself.
    """
    contexts = {
        "house": xxhash64("numbers"),
        "area": _grid_cell_id(_AREA_CELL_DEGREES),
        "door": _grid_cell_id(_POINT_CELL_DEGREES),
    }
    deletions = (
        _with_deletion_hashes(forms)
        .withColumns(contexts)
        .select("id", *contexts, inline("deletions"))
    )
    blocking_keys = array(
        xxhash64("fingerprint", "house"),
        when(col("area").isNotNull(), xxhash64("fingerprint", "house", "area")),
        when(
            col("door").isNotNull() & (col("character") <= "9"),
            xxhash64("fingerprint", "door"),
        ),
    )
    return deletions.select("id", explode(blocking_keys).alias("meeting")).where(
        "meeting IS NOT NULL"
    )


def _find_match_candidates(spellings: DataFrame) -> DataFrame:
    """Return each form as a ``candidate`` for every blocking key (``meeting``) that it shares with another form."""
    form_cols = ["form", "as_written", "numbers"]
    form_stats = spellings.groupBy(*form_cols).agg(
        _sum_incidents("incidents"), _most_frequent_position()
    )
    forms = materialize(form_stats.withColumn("id", xxhash64(*form_cols)), "forms")
    blocking_keys = _generate_blocking_keys(forms)
    # Nearly all blocks contain a single form, so join the text back only for the shared keys.
    shared_keys = (
        blocking_keys.groupBy("meeting")
        .agg((F.min("id") != F.max("id")).alias("shared"))
        .where("shared")
    )
    block_members = lookup_join(
        blocking_keys,
        materialize(shared_keys.drop("shared"), "shared"),
        ["meeting"],
        "inner",
    ).distinct()
    meets_min_length = (F.length("as_written") >= MIN_FUZZY_MATCH_LENGTH).alias(
        "is_telling"
    )
    candidates = forms.select(
        "id",
        struct("incidents", "form", "numbers", "position", meets_min_length).alias(
            "candidate"
        ),
    )
    return materialize(block_members.join(candidates, "id"), "meetings")


def _match_misspellings(spellings: DataFrame) -> DataFrame:
    """Map each misspelled form to its best match, preferring equal house numbers, then the highest incident count."""
    candidates = _find_match_candidates(spellings)
    pairs = lookup_join(
        candidates,
        candidates.groupBy("meeting").agg(F.max("candidate").alias("leader")),
        ["meeting"],
    )
    distance = geo.distance_m(col("candidate.position"), col("leader.position"))
    same_numbers = col("candidate.numbers") == col("leader.numbers")
    is_text_match = (
        same_numbers & col("candidate.is_telling") & col("leader.is_telling")
    )
    is_match = when(
        is_text_match, coalesce(distance <= SAME_PLACE_RADIUS_M, lit(True))
    ).otherwise(distance <= SAME_POINT_RADIUS_M)
    matches = pairs.where(is_match & (col("candidate.form") != col("leader.form")))
    best_match = F.max(struct(same_numbers, "leader.incidents", "leader.form"))["form"]
    return matches.groupBy("candidate.form").agg(best_match.alias("leading_form"))


def resolve_places(staging: DataFrame) -> DataFrame:
    """Return one row per distinct address, with the place it resolves to.

    Each place takes its most frequent spelling and its most frequent coordinates. ``match`` gives the match type:
    the ``preferred`` spelling itself, a ``variant`` with the same canonical form, or a ``misspelt`` fuzzy match.
    """
    spellings = materialize(
        _split_distant_spellings(
            materialize(_aggregate_spellings(staging), "spellings")
        ),
        "spellings",
    )
    resolved = materialize(
        with_component(spellings, "form", _match_misspellings(spellings)), "resolved"
    )
    places = (
        resolved.withColumn("spelling", struct("address", "form"))
        .groupBy("component")
        .agg(
            most_frequent("spelling", "incidents").alias("preferred"),
            F.sum("incidents").alias("place_incidents"),
            count("*").alias("place_spellings"),
            _most_frequent_position(),
        )
    )
    return lookup_join(resolved.drop("position"), places, ["component"]).selectExpr(
        "address",
        "preferred.address AS place_address",
        "CASE WHEN address = preferred.address THEN 'preferred' WHEN form = preferred.form THEN 'variant'"
        " ELSE 'misspelt' END AS match",
        "incidents",
        "place_incidents",
        "place_spellings",
        "position.latitude",
        "position.longitude",
    )

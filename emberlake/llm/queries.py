"""Predefined queries that each apply one operator to a full table in a corpus folder.

The folder contains the Parquet tables ``documents``, ``labels`` and ``pages``. Some queries come with DuckDB
reference SQL, which the tests use to validate the result, or the part of it that SQL can express.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from emberlake.llm import (
    cotraining,
    exact_dedup,
    mixing,
    pieces,
    quality_rules,
    recipe,
    toxicity,
    url_filter,
    warc,
)
from emberlake.llm.jaccard_join import JaccardJoin
from emberlake.runtime.scratch import materialize, scratch_folder
from emberlake.sources.datasets import table_path

# Labels for one in this many documents are held out from training so they can be used to measure accuracy.
HELD_OUT_FOLDS = 5


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, name))


EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count at a Jaccard similarity threshold of 0.8."""
    return JaccardJoin.of(read_corpus_table(spark, folder, "documents")).classes()


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and ``sampled`` flag for the target source/language/topic mix."""
    enriched_df = mixing.with_tokens_and_topic(
        read_corpus_table(spark, folder, "documents")
    )
    metadata_df = materialize(
        enriched_df.select("doc_id", *recipe.MIX_TARGETS, "n_tokens"), "profiles"
    )
    return mixing.fit_mixture(
        metadata_df, recipe.MIX_TARGETS, recipe.MIX_BUDGET_SHARE
    ).weigh(metadata_df)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its most toxic clause."""
    docs = read_corpus_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, folder))
    return _with_prediction(model.score(docs, carry=["doc_id"]))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, based on its content and metadata."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = _with_prediction(
        cotraining.classify_quality(docs, _training_labels(spark, folder))
    )
    return predictions.selectExpr(
        "doc_id", "predicted = 1 AS kept", "* EXCEPT (doc_id)"
    )


WORD_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
               AS wording
    FROM words QUALIFY place + 7 <= n_words
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1), range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts and compression ratios, and whether it passes the quality rules."""
    return quality_rules.judge_quality(
        read_corpus_table(spark, folder, "documents"), carry=["doc_id"]
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    return pieces.encode_and_decode(
        docs, recipe.load_tokenizer(spark), carry=["doc_id"]
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


URL_RULES_SQL = r"""
WITH rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, parsed.host, parsed.path, max_by(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM parsed LEFT JOIN rules
    ON (parsed.host = rules.host OR ends_with(parsed.host, '.' || rules.host)) AND starts_with(parsed.path, rules.path)
GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, using a matching rule or else similarity to rule-matched URLs."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, recipe.URL_RULES).drop("url")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           IF(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication, then read back the page inventory."""
    archive_folder = scratch_folder(spark, "archives")
    warc.archive_pages(read_corpus_table(spark, folder, "pages"), archive_folder)
    inventory = warc.page_inventory(spark, archive_folder).drop("url")
    return inventory.withColumns(
        {name: col(name).cast("long") for name in ("page_id", "refers_to")}
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").where(~_is_held_out())


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    detail_cols = scored_df.drop("doc_id", "score").columns
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *detail_cols
    )

"""Detect and remove benchmark contamination in training documents using only DataFrame operations.

Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. A phrase is an n-gram of
``window`` words from a benchmark item, or the whole item if it is shorter. Phrase hashes are broadcast if their
measured size is small enough, with a shuffle join as the fallback. Document n-grams are looked up in that set during
the scan, and each hash match is verified against the phrase text. Only verified matches are shuffled.

Null or empty text has no words, in both documents and items. An item with a null id still flags words but is omitted
from ``item_ids``. Items that share an id count as one, and duplicate documents each get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.documents import (
    KEY,
    join_documents,
    select_with_original_row,
    select_texts,
    exclude_documents,
)
from tieout.llm.intervals import merge_overlaps
from tieout.plans.groups import join_null_safe
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize, materialize_small, measure

WINDOW = 10

# Listing characters individually lets Java use a single table lookup, which is three times as fast as ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
SEPARATOR_PATTERN = f"[{_SEPARATORS}]"
WORD_PATTERN = f"[^{_SEPARATORS}]+"

_PHRASE_IN_BOUNDS = "first_word + length <= size(words)"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the ``benchmark`` items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, the word ``spans`` covered by matching phrases, the matched word count ``n_hit``,
    and the ``item_ids`` of the matching benchmark items as sorted strings.
    """
    phrases = _build_benchmark_phrases(benchmark, window)
    matches = materialize(_find_phrase_matches(docs, phrases))
    items_by_phrase = phrases.groupBy("phrase").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    items_by_doc = (
        lookup_join(
            matches.select(*KEY, "phrase").distinct(), items_by_phrase, ["phrase"]
        )
        .select(*KEY, F.explode("item_ids").alias("item_id"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    word_counts = select_texts(docs).select(
        *KEY, F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    return join_documents(
        word_counts,
        join_null_safe(_merge_match_spans(matches), items_by_doc, KEY, "left"),
        "left",
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows of ``docs`` that contain no ``benchmark`` phrase."""
    return exclude_documents(
        docs, _find_phrase_matches(docs, _build_benchmark_phrases(benchmark, window))
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with matched words and their trailing separators removed."""
    docs_with_spans = join_documents(
        select_texts(docs),
        _merge_match_spans(
            _find_phrase_matches(docs, _build_benchmark_phrases(benchmark, window))
        ),
        "left",
    )
    leading_separators = F.regexp_extract("text", f"^{SEPARATOR_PATTERN}*", 0)
    tokens = F.when(
        F.isnotnull("spans"),
        F.regexp_extract_all("text", F.lit(f"{WORD_PATTERN}{SEPARATOR_PATTERN}*"), 0),
    )
    clean_segments = F.zip_with(
        F.array_prepend("spans.end_word", 0),
        F.array_append("spans.first_word", F.size("pieces")),
        lambda start, stop: F.array_join(
            F.slice("pieces", start + 1, stop - start), ""
        ),
    )
    clean_text = F.when(F.isnull("spans"), F.col("text")).otherwise(
        F.concat(leading_separators, F.array_join(clean_segments, ""))
    )
    return docs_with_spans.withColumn("pieces", tokens).select(
        "doc_id", clean_text.alias("text")
    )


def _extract_words() -> Column:
    lowercased = F.translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")


def _phrase_columns() -> dict[str, Column]:
    words = F.expr("slice(words, first_word + 1, length)")
    return {"phrase_hash": F.xxhash64(words), "phrase": F.array_join(words, " ")}


def _explode_words(df: DataFrame, *keys: str) -> DataFrame:
    # Use an outer generator: otherwise Catalyst infers a filter that would tokenize every text a second time.
    exploded_df = df.select(*keys, _extract_words()).select(
        "*", F.posexplode_outer("words").alias("first_word", "word")
    )
    return exploded_df.filter("word IS NOT NULL").withColumn(
        "word_hash", F.xxhash64("word")
    )


def _build_benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    words_df = _explode_words(
        select_with_original_row(benchmark, item_id="string", text="string"), "item_id"
    )
    in_bounds_df = words_df.withColumn(
        "length", F.least(F.size("words"), F.lit(window))
    ).filter(_PHRASE_IN_BOUNDS)
    return materialize_small(
        in_bounds_df.withColumns(_phrase_columns())
        .drop("words", "word", "first_word")
        .distinct()
    )


def _find_phrase_matches(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find all phrase occurrences. At each word, check only the lengths of the phrases that start with it."""
    lengths_by_first_word = measure(
        phrases.groupBy("word_hash").agg(F.collect_set("length").alias("lengths"))
    )
    words_df = _explode_words(select_texts(docs), *KEY)
    if lengths_by_first_word.fits_in(1):
        words_df = words_df.join(F.broadcast(lengths_by_first_word.rows), "word_hash")
    else:
        # A shuffle join would copy a document's word array once per word, so check every phrase length instead.
        words_df = words_df.withColumn(
            "lengths", phrases.agg(F.collect_set("length")).scalar()
        )
    ngrams = (
        words_df.withColumn("length", F.explode("lengths"))
        .filter(_PHRASE_IN_BOUNDS)
        .withColumns(_phrase_columns())
    )
    ngrams = ngrams.selectExpr(
        *KEY, "first_word", "first_word + length AS end_word", "phrase_hash", "phrase"
    )
    phrases_by_hash = phrases.groupBy("phrase_hash").agg(
        F.collect_set("phrase").alias("known")
    )
    verified_matches = lookup_join(ngrams, phrases_by_hash, ["phrase_hash"]).filter(
        "array_contains(known, phrase)"
    )
    return verified_matches.drop("phrase_hash", "known")


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    return (
        merge_overlaps(matches, KEY)
        .groupBy(*KEY)
        .agg(
            F.expr("sum(end_word - first_word) AS n_hit"),
            F.expr("sort_array(collect_list(struct(first_word, end_word))) AS spans"),
        )
    )

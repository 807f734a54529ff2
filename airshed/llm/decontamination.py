"""Finding benchmark passages in training documents by winnowing, in built-in functions only.

Of every ``width`` consecutive word ``k``-grams, only the one with the least hash is kept (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Two texts that share ``k + width - 1`` words therefore keep the same k-gram from among them.
The kept k-grams are joined, and each hit is extended both ways by comparing the words themselves. So no shared span
of that length is missed, and no collision of hashes is taken for one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.rows import left_join_lookup, document_key
from airshed.llm.text import TERM_PATTERN, count_words, let, lower_words
from airshed.operators.joins import join_skewed_lookup
from airshed.scratch import materialize

_POSITION_MASK = 2**31 - 1


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: float = 5
) -> DataFrame:
    """Add to each document what it shares with the ``benchmark`` (``item_id``, ``text``).

    Words are compared without ASCII case and punctuation. A document's word is hit if it lies in a run of ``window``
    words that an item has too, or in a whole item that is shorter. The added columns, which replace any so named, are:

    - ``n_words`` and ``n_hit``, and the hit ``spans`` as word positions from 0, with ``stop`` excluded;
    - ``item_ids``, the sorted ids of the items found;
    - ``contaminated``, whether some words, and at least ``percent`` of all, are hit.

    Null and empty texts have no words and match nothing, nor does an empty benchmark. Repeated documents get the same
    result. Items that repeat an id count as one, and one without an id hits words but isn't listed.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    needed = F.least(count_words(F.col("text"), TERM_PATTERN), F.lit(window))
    items = benchmark.select(
        "item_id",
        "text",
        needed.alias("needed"),
        _guarantee_threshold(needed, window).alias("guarantee"),
    )
    guarantees = sorted(items.select(F.collect_set("guarantee")).first()[0])
    passages = materialize(
        _build_item_passages(items, guarantees, window), "benchmark-passages"
    )
    keyed = documents.select(document_key().alias("key"), "text")
    seeds = materialize(
        _find_seed_matches(keyed, passages, guarantees), "shared-fingerprints"
    )
    matches = _extend_seed_matches(
        _build_document_passages(keyed, seeds, window), passages
    )
    found = matches.groupBy("key").agg(
        _merge_spans(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.stop - span.start,
    )
    marked = left_join_lookup(
        documents, document_key(), found.withColumn("n_hit", n_hit)
    ).withColumns(
        {
            "n_words": count_words(F.col("text"), TERM_PATTERN),
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "spans": F.coalesce("spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )
    hit = F.col("n_hit")
    return marked.withColumn(
        "contaminated", (hit > 0) & (hit * 100 >= F.col("n_words") * percent)
    )


def winnow(words: Column, guarantee: int) -> Column:
    """The ``position`` and ``fingerprint`` of kept k-grams, of which any ``guarantee`` consecutive words hold one.

    ``k`` is the greatest power of two that fits. Of equal hashes in a window the first is kept.
    """
    k = 1 << guarantee.bit_length() - 1

    def kept(hashes: Column) -> Column:
        # A rank holds the hash above the position, so that a minimum names both.
        ranks = F.transform(
            hashes, lambda value, at: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(at)
        )
        least = F.array_distinct(_sliding_reduce(ranks, guarantee - k + 1, F.least))
        positions = F.transform(
            least, lambda rank: rank.bitwiseAND(_POSITION_MASK).cast("int")
        )
        return F.transform(
            positions,
            lambda at: F.struct(at.alias("position"), hashes[at].alias("fingerprint")),
        )

    return let(
        (
            _sliding_reduce(words, k, F.xxhash64)
            if k > 1
            else F.transform(words, lambda word: F.xxhash64(word))
        ),
        kept,
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine every ``width`` consecutive values. Each pass joins two runs, and so up to doubles their length."""
    if width == 1:
        return values
    shift = width // 2

    def joined(runs: Column) -> Column:
        count = F.greatest(F.size(runs) - shift, F.lit(0))
        return F.zip_with(
            F.slice(runs, 1, count),
            F.slice(runs, shift + 1, count),
            lambda a, b: combine(a, b),
        )

    return let(_sliding_reduce(values, width - shift, combine), joined)


def _add_ngram_context(words: Column, grams: Column, window: int) -> Column:
    """Give each k-gram the words that a window around it can reach: ``behind`` it, nearest first, and ``ahead``."""

    def surrounded(gram: Column) -> Column:
        reach = F.least(F.lit(window - 1), gram.position)
        behind = F.reverse(F.slice(words, gram.position - reach + 1, reach))
        return gram.withField("behind", behind).withField(
            "ahead", F.slice(words, gram.position + 1, window)
        )

    return F.transform(grams, surrounded)


def _tokenize_text() -> Column:
    return lower_words(F.col("text"), TERM_PATTERN)


def _guarantee_threshold(needed: Column, window: int) -> Column:
    """The span to winnow an item for. Short items fall into a few classes, as documents are winnowed for each."""
    power_of_two = F.pow(F.lit(2), F.length(F.bin(needed)) - 1)
    return F.when(needed == window, needed).when(needed > 0, power_of_two).cast("int")


def _winnow_by_thresholds(
    words: Column, guarantees: Sequence[int], applies: Callable[[int], Column]
) -> Column:
    none = F.array().cast("array<struct<position: int, fingerprint: bigint>>")
    return F.concat(
        none,
        *(
            F.when(applies(span), winnow(words, span)).otherwise(none)
            for span in guarantees
        )
    )


def _build_item_passages(
    items: DataFrame, guarantees: Sequence[int], window: int
) -> DataFrame:
    """The items' fingerprints with their surroundings. Items with the same wording there share a row."""

    def passages(words: Column) -> Column:
        return _add_ngram_context(
            words,
            _winnow_by_thresholds(words, guarantees, F.col("guarantee").eqNullSafe),
            window,
        )

    return (
        items.select("item_id", "needed", F.inline(let(_tokenize_text(), passages)))
        .groupBy("fingerprint", "needed", F.struct("behind", "ahead").alias("item"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_seed_matches(
    documents: DataFrame, passages: DataFrame, guarantees: Sequence[int]
) -> DataFrame:
    """The documents that share a fingerprint with some item, each with the array of such ``seeds``."""
    grams = let(
        _tokenize_text(),
        lambda words: _winnow_by_thresholds(words, guarantees, lambda _: F.lit(True)),
    )
    fingerprints = documents.select("key", F.inline(grams))
    shared = join_skewed_lookup(
        fingerprints, passages.select("fingerprint"), ["fingerprint"], "left_semi"
    )
    return shared.groupBy("key").agg(
        F.collect_set(F.struct("position", "fingerprint")).alias("seeds")
    )


def _build_document_passages(
    documents: DataFrame, seeds: DataFrame, window: int
) -> DataFrame:
    passages = let(
        _tokenize_text(),
        lambda words: _add_ngram_context(words, F.col("seeds"), window),
    )
    return join_skewed_lookup(documents, seeds, ["key"]).select(
        "key", F.inline(passages)
    )


def _extend_seed_matches(
    document_passages: DataFrame, item_passages: DataFrame
) -> DataFrame:
    """The run of equal words around each shared fingerprint, from ``start`` to ``stop``, where it is long enough."""
    pairs = join_skewed_lookup(document_passages, item_passages, ["fingerprint"])
    start = F.col("position") - _common_prefix_length(
        F.col("behind"), F.col("item.behind")
    )
    stop = F.col("position") + _common_prefix_length(
        F.col("ahead"), F.col("item.ahead")
    )
    runs = pairs.select(
        "key", "item_ids", "needed", start.alias("start"), stop.alias("stop")
    )
    return runs.filter("stop - start >= needed")


def _common_prefix_length(words: Column, others: Column) -> Column:
    agree = F.zip_with(words, others, lambda word, other: word.eqNullSafe(other))
    return (F.array_position(F.array_append(agree, False), False) - 1).cast("int")


def _merge_spans(spans: Column) -> Column:
    """The spans in order, with those that overlap or touch made one.

    With starts and stops sorted apart, there is a gap wherever a start lies beyond the stop before it.
    """

    def between_gaps(ends: Column) -> Column:
        starts = F.filter(
            ends.starts,
            lambda start, at: ~(start <= F.get(ends.stops, at - 1)).eqNullSafe(True),
        )
        stops = F.filter(
            ends.stops,
            lambda stop, at: ~(F.get(ends.starts, at + 1) <= stop).eqNullSafe(True),
        )
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    in_order = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["stop"]).alias("stops"),
    )
    return let(in_order, between_gaps)

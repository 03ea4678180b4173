"""Word segmentation trained on the output of an external segmenter.

The model is a unigram lexicon: a table of counts for words and word shapes. A shape records which
of a word's tokens are Han characters, and gives out-of-vocabulary words a non-zero probability.
Each text is segmented into its most likely word sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
)

from aislemap.functions import text
from aislemap.operators.groups import join_groups, partition_by
from aislemap.sources.scratch import materialize

# Every n-gram of up to this many tokens is a candidate word. Longer words come from the lexicon.
MAX_SHORT_WORD_LENGTH = 6

# The expected out-of-vocabulary rate, and the token alphabet size assumed for unknown words.
UNKNOWN_WORD_RATE = 0.2
ALPHABET_SIZE = 5000


def attach_labels(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``label``: the latest segmentation of ``raw_text``, if it only regroups its ``terms``."""
    latest = (
        dictionary.filter("terms != ''")
        .groupBy("raw_text")
        .agg(expr("min(struct(-pt, terms)).terms AS label"))
    )
    # Match each character with its trailing space, if any. A valid label may only remove spaces.
    split_chars = "regexp_extract_all({}, '[^ ] ?| ', 0)".format
    is_valid = f"""forall(zip_with({split_chars("terms")}, {split_chars("label")},
                                   (token, word) -> startswith(token, word)), fits -> fits)"""
    labelled = texts.join(latest, "raw_text", "left")
    return labelled.withColumn("label", expr(f"if({is_valid}, label, NULL)"))


def labelled_texts(dictionary: DataFrame) -> DataFrame:
    """Return ``raw_text, terms, label`` for texts with a valid label in a segmenter's dictionary."""
    texts = (
        dictionary.select("raw_text")
        .distinct()
        .withColumn("terms", text.terms("raw_text"))
    )
    return attach_labels(texts, dictionary).filter("label IS NOT NULL")


def examples_from_names(names: DataFrame) -> DataFrame:
    """Build ``terms, label`` examples from names, treating each alphanumeric run as a word."""
    matches = regexp_extract_all(lower("raw_text"), lit(r"[\p{L}\p{N}]+"), 0)
    words = names.select(explode(matches).alias("label")).distinct()
    return words.select(text.terms("label").alias("terms"), "label")


def deduplicate_labels(labelled: DataFrame) -> DataFrame:
    """Keep one ``label`` per distinct ``terms``, so that variants of the same text count once."""
    return labelled.groupBy("terms").agg(F.min("label").alias("label"))


def train(examples: DataFrame) -> DataFrame:
    """Count the space-separated words in ``label`` and their shapes as ``kind, entry, n``."""
    return (
        examples.select(explode(split("label", " ")).alias("word"))
        .withColumn("shape", _token_type_pattern(col("word")))
        .selectExpr("stack(2, 'word', word, 'shape', shape) AS (kind, entry)")
        .groupBy("kind", "entry")
        .agg(count("*").alias("n"))
    )


def segment(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Segment distinct, non-empty ``terms`` into ``words``."""
    return segment_held_out(texts.selectExpr("terms", "string(NULL) AS label"), model)


def segment_terms(df: DataFrame, model: DataFrame) -> DataFrame:
    """Regroup ``terms`` into words. Each distinct text is segmented once, so duplicates agree."""
    df = materialize(df)
    words = segment(df.select("terms").filter("terms != ''").distinct(), model)
    segmented = join_groups(df, words, ["terms"], "left")
    return materialize(
        segmented.withColumn("terms", coalesce("words", "terms")).drop("words")
    )


def boundary_agreement(dictionary: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return one row with the fraction of token boundaries where dictionary and labels agree."""

    def boundaries_sql(words_col: str) -> str:
        append_offset = (
            "(ends, word) -> array_append(ends, element_at(ends, -1) + length(word))"
        )
        return f"aggregate(split({words_col}, ' '), array(0), {append_offset})"

    segmented = dictionary.selectExpr("raw_text", "terms AS words").distinct()
    n_mismatches = (
        "size(array_except(found, wanted)) + size(array_except(wanted, found))"
    )
    return (
        segmented.join(labelled, "raw_text")
        .selectExpr(
            "size(split(terms, ' ')) - 1 AS n_gaps",
            f"{boundaries_sql('words')} AS found",
            f"{boundaries_sql('label')} AS wanted",
        )
        .selectExpr(
            "count(*) AS n_texts",
            "sum(n_gaps) AS n_gaps",
            f"1 - try_divide(sum({n_mismatches}), sum(n_gaps)) AS agreement",
        )
    )


def segment_held_out(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Run leave-one-out segmentation, excluding each example's ``label`` from the model counts."""
    words = model.filter("kind = 'word'").selectExpr("entry AS word", "n AS n_word")
    shapes = model.filter("kind = 'shape'").selectExpr("entry AS shape", "n AS n_shape")
    n_words = shapes.selectExpr("coalesce(sum(n_shape), 0)").scalar()
    known_weight = f"{1 - UNKNOWN_WORD_RATE}D * (coalesce(n_word, 0) - own_word)"
    unknown_weight = f"""{UNKNOWN_WORD_RATE}D * (coalesce(n_shape, 0) - own_shape + 0.01D)
                  / pow({ALPHABET_SIZE}, length(shape))"""
    spans = join_groups(_candidate_words(examples, words), words, ["word"], "left")
    lattices = (
        join_groups(spans, shapes, ["shape"], "left")
        .withColumn("n_words", n_words)
        .withColumn(
            "log_p",
            expr(
                f"ln(({known_weight} + {unknown_weight}) / (n_words - own_words + 1))"
            ),
        )
        .filter("log_p IS NOT NULL")
        .transform(partition_by, "text_id")
        .groupBy("text_id", "stop")
        .agg(
            expr("collect_list(struct(length(shape) AS size, word, log_p)) AS endings")
        )
        .groupBy("text_id")
        .agg(
            expr("sort_array(collect_list(struct(stop, endings))).endings AS lattice"),
            expr("max(array_max(endings.size)) AS longest"),
        )
    )
    # Viterbi: ``paths`` holds the best segmentation ending at each recent token, latest first.
    best_path = """aggregate(
        lattice,
        array(struct(0D AS log_p, '' AS words)),
        (paths, endings) -> slice(array_prepend(paths, array_max(transform(endings, e -> struct(
            paths[e.size - 1].log_p + e.log_p AS log_p,
            concat(paths[e.size - 1].words, ' ', e.word) AS words)))), 1, longest),
        paths -> ltrim(paths[0].words))"""
    tokens = "transform(lattice, endings -> array_min(endings).word)"
    return lattices.selectExpr(
        f"array_join({tokens}, ' ') AS terms", f"{best_path} AS words"
    )


def _token_type_pattern(terms: Column) -> Column:
    """Encode each Han character as 'H' and each non-Han token as 'a'."""
    non_han_masked = regexp_replace(terms, r"[^\p{IsHan} ]+", "a")
    return replace(regexp_replace(non_han_masked, r"\p{IsHan}", "H"), lit(" "))


def _candidate_words(examples: DataFrame, words: DataFrame) -> DataFrame:
    """Generate candidate word spans, with word and shape counts from the text's own label."""
    label_words = coalesce(split("label", " "), array())
    texts = examples.withColumn("text_id", text.digest("terms"))
    texts = partition_by(texts, "text_id").join(
        _long_word_candidates(texts, words), "text_id", "left"
    )
    texts = texts.select(
        "text_id",
        coalesce("long_runs", array()).alias("long_runs"),
        split("terms", " ").alias("tokens"),
        _token_type_pattern(col("terms")).alias("pattern"),
        label_words.alias("own"),
        transform(label_words, _token_type_pattern).alias("own_shapes"),
    )
    short_spans = f"""flatten(transform(sequence(1, size(tokens)), stop ->
        transform(sequence(1, least(stop, {MAX_SHORT_WORD_LENGTH})), n -> struct(stop, n))))"""
    spans = f"""transform(concat({short_spans}, long_runs), run -> named_struct(
        'stop', run.stop,
        'word', array_join(slice(tokens, run.stop - run.n + 1, run.n), ''),
        'shape', substring(pattern, run.stop - run.n + 1, run.n)))"""
    spans_with_counts = f"""transform({spans}, run -> struct(
        run.stop, run.word, run.shape,
        size(own) - size(array_remove(own, run.word)),
        size(own) - size(array_remove(own_shapes, run.shape))))"""
    return texts.selectExpr(
        "text_id",
        "size(own) AS own_words",
        f"inline({spans_with_counts}) AS (stop, word, shape, own_word, own_shape)",
    )


def _long_word_candidates(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Collect each text's ``long_runs``: token spans matching a known word's prefix and length."""
    prefix_length = MAX_SHORT_WORD_LENGTH + 1
    prefixes = (
        words.filter(f"length(word) >= {prefix_length}")
        .selectExpr(f"left(word, {prefix_length}) AS opening", "length(word) AS length")
        .distinct()
    )
    # Compute each token's character offsets in the text with spaces removed.
    spans = (
        texts.selectExpr("text_id", "posexplode(split(terms, ' ')) AS (place, token)")
        .withColumn(
            "end", expr("sum(length(token)) OVER (PARTITION BY text_id ORDER BY place)")
        )
        .withColumn("start", expr("end - length(token)"))
    )
    lookahead = f"""collect_list(token) OVER (
        PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {MAX_SHORT_WORD_LENGTH} FOLLOWING)"""
    span_prefixes = spans.withColumn(
        "opening", expr(f"left(concat_ws('', {lookahead}), {prefix_length})")
    )
    return (
        join_groups(span_prefixes, prefixes, ["opening"])
        .selectExpr("text_id", "place AS first", "start + length AS end")
        .join(
            spans.selectExpr("text_id", "end", "place + 1 AS stop"), ["text_id", "end"]
        )
        .filter(f"stop - first > {MAX_SHORT_WORD_LENGTH}")
        .groupBy("text_id")
        .agg(expr("collect_list(struct(stop, stop - first AS n)) AS long_runs"))
    )

"""Quality rules from robust multivariate outliers, in DataFrame expressions only.

Every text gets a vector of transformed statistics.  For each language and source
a minimum-covariance-determinant estimate gives the centre and spread of the bulk
of the texts.  A text whose Mahalanobis distance from the centre is too large is
rejected, and so is one that fails a fixed rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.session import materialize
from hirelytics.sources.tables import read_table

BLANKS = " \t\n\u000b\f\r"
WINDOW = 8
#: Bits for a window's place in a text when hash and place share a number.
PLACE_BITS = 28
LEAST_WORDS = 20
#: Share of a group's texts that its estimate rests on.
BULK = 0.75
#: Concentration steps: estimate from the bulk, then choose the nearest texts anew.
STEPS = 3
#: Smaller groups are measured by a larger one that holds them.
LEAST_GROUP = 200
#: In place of a language or source: all of them.  Names of real ones begin with =.
ALL = "*"
#: Median of a chi-squared variable with as many degrees of freedom as STATISTICS.
CHI_MEDIAN = 4.35
#: Squared distance from which a text is an outlier.
FARTHEST = 100.0
#: The transformed statistics and the spread that each has at least.  Most texts have
#: no symbols or repeats at all, and a bulk without spread would reject the first one
#: that has any.  Some repeated lines are normal, so theirs is wider.
STATISTICS = {"length": 0.02, "symbols": 0.02, "lines": 0.08, "repeats": 0.08, "capitals": 0.02}
LEAST_VARIANCE = [spread ** 2 for spread in STATISTICS.values()]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, hashes: Column) -> Column:
    """How many words lie in a window whose hash occurs at least twice."""
    mask = F.lit((1 << PLACE_BITS) - 1)

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.get(hashes, a.bitwiseAND(mask).cast("int"))
                          == F.get(hashes, b.bitwiseAND(mask).cast("int")), F.lit(False))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.least(
            F.lit(WINDOW).cast("long"), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

    packed = F.transform(hashes, lambda h, k: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(
        k.cast("long")))
    count = _let(F.sort_array(packed), lambda order: _let(
        F.sort_array(F.transform(
            F.filter(order, lambda x, k: same(x, F.get(order, k + 1)) | same(x, F.get(order, k - 1))),
            lambda x: x.bitwiseAND(mask))), covered))
    return (F.when(F.size(words) <= WINDOW, F.lit(0).cast("long"))
            .when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
            .otherwise(count))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts that the rules use: ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words`` (words in 8-word windows
    that occur at least twice) and ``n_capitals``.  A null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(whole, F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"\s+"))
    lines = F.transform(F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
                        lambda x: F.xxhash64(x))
    kept = [c for c in docs.columns if c not in (text, "_words", "_hashes", "_lines")]
    split = docs.select(*kept, text, words.alias("_words"), lines.alias("_lines"))
    hashed = split.withColumn("_hashes", F.when(
        F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - WINDOW + 1),
            lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))))
    n = lambda c: c.cast("long")
    return hashed.select(
        *kept, n(F.size("_words")).alias("n_words"),
        n(F.length(F.array_join("_words", ""))).alias("word_chars"),
        n(F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))).alias("n_symbols"),
        n(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        repeated_words(F.col("_words"), F.col("_hashes")).alias("n_repeat_words"),
        n(F.coalesce(F.regexp_count(text, F.lit(r"\p{Lu}")), F.lit(0))).alias("n_capitals"))


def _vector() -> list[Column]:
    """The transformed statistics.  A few pseudo-words steady those of short texts."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return [F.log((chars + 250) / (words + 50)),
            F.sqrt(F.col("n_symbols") / (chars + 100)),
            F.sqrt(F.col("n_dup_lines") / (words + 100)),
            F.sqrt(F.col("n_repeat_words") / (words + 100)),
            F.sqrt(F.col("n_capitals") / (chars + 100))]


def _spread(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Centre (m0..) and Cholesky factor (l00, l10..) of the covariance, from the
    sums n, s0.. and q00, q10.. of each group."""
    size = range(len(STATISTICS))
    out = moments.select(*keys, "n", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in size],
                         *[F.col(f"q{i}{j}") for i in size for j in range(i + 1)])
    for i in size:
        for j in range(i + 1):
            rest = (F.col(f"q{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
                    - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0)))
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_VARIANCE[i])
                                 if i == j else rest / F.col(f"l{j}{j}"))
    return out.select(*keys, F.col("n").alias("bulk"), *[f"m{i}" for i in size],
                      *[f"l{i}{j}" for i in size for j in range(i + 1)])


def _measured(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their squared distance from the centre of their group."""
    kept = [c for c in rows.columns if c != "distance"]
    out = rows.select(kept).join(groups, keys, "left")
    for i in range(len(STATISTICS)):
        out = out.withColumn(f"y{i}", (F.col(f"v{i}") - F.col(f"m{i}") - sum(
            (F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))) / F.col(f"l{i}{i}"))
    square = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(STATISTICS))), F.lit(0.0))
    return out.select(*kept, square.alias("distance"))


def estimate_groups(known: DataFrame) -> DataFrame:
    """For each ``_lang`` and ``_source`` of ``known``: ``_judge``, the estimate that its
    texts are measured by, and ``_teaches``, the estimates that they contribute to.
    Small groups are judged by their whole language, small languages by the corpus."""
    counts = materialize(known.groupBy("_lang", "_source").agg(F.count("*").alias("_n")))
    langs = materialize(counts.groupBy("_lang").agg(F.sum("_n").alias("_all"), F.min("_n").alias("_least")))
    key = lambda *names: F.struct(*[n.alias(c) for n, c in zip(names, ("_lang", "_source"))])
    own, everything = key(F.col("_lang"), F.col("_source")), key(F.lit(ALL), F.lit(ALL))
    language = key(F.col("_lang"), F.lit(ALL))
    large, common = F.col("_n") >= LEAST_GROUP, F.col("_all") >= LEAST_GROUP
    teaches = [F.when(large, own), F.when(common & (F.col("_least") < LEAST_GROUP), language)]
    if not langs.filter(~common).isEmpty():
        teaches.append(everything)
    return materialize(counts.join(langs, "_lang").select(
        "_lang", "_source", F.when(large, own).when(common, language).otherwise(everything).alias("_judge"),
        F.filter(F.array(*teaches), lambda k: k.isNotNull()).alias("_teaches")))


def robust_distances(rows: DataFrame, lang: str, source: str) -> DataFrame:
    """``rows`` (with the columns of ``text_statistics``) with ``distance``: how far a
    text lies from the bulk of its language and source, or of the next larger group if
    these have few texts.  A null language or source is a value of its own."""
    size = range(len(STATISTICS))
    keys, vector = ["_lang", "_source"], [f"v{i}" for i in size]
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    known = rows.withColumns({"_lang": name(lang), "_source": name(source)})
    known = (known.join(estimate_groups(known), keys).drop(*keys)
             .withColumns(dict(zip(vector, _vector()))))
    out = known.select(F.explode("_teaches").alias("_key"), *vector).select("_key.*", *vector)
    quarters = out.groupBy(keys).agg(*[F.percentile_approx(f"v{i}", [0.25, 0.5, 0.75], 1000)
                                       .alias(f"p{i}") for i in size])
    estimate = materialize(quarters.select(
        *keys, *[F.col(f"p{i}")[1].alias(f"m{i}") for i in size],
        *[(F.sqrt(F.pow((F.col(f"p{i}")[2] - F.col(f"p{i}")[0]) / 1.35, 2) + LEAST_VARIANCE[i])
           if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in size for j in range(i + 1)]))
    # A few numbers for each group, saved so that later steps don't repeat earlier ones.
    for _ in range(STEPS):
        out = _measured(out, estimate, keys)
        edge = materialize(out.groupBy(keys).agg(F.percentile_approx("distance", BULK, 1000).alias("edge")))
        moments = (out.join(edge, keys).filter(F.col("distance") <= F.col("edge")).groupBy(keys)
                   .agg(F.count("*").alias("n"), *[F.sum(f"v{i}").alias(f"s{i}") for i in size],
                        *[F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"q{i}{j}")
                          for i in size for j in range(i + 1)]))
        estimate = materialize(_spread(moments, keys))
    # The bulk is tighter than the whole; the median distance says by how much.
    middle = materialize(_measured(out, estimate, keys).groupBy(keys).agg(
        F.percentile_approx("distance", 0.5, 1000).alias("_middle")))
    judged = known.select(*rows.columns, *vector, "_judge.*")
    return (_measured(judged, estimate, keys).join(middle, keys)
            .withColumn("distance", F.col("distance") * CHI_MEDIAN
                        / F.greatest(F.lit(CHI_MEDIAN), F.col("_middle")))
            .drop(*keys, "_middle", *vector))


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """``docs`` without its text, with its statistics, ``distance``, ``base_failed``
    (fewer than 20 words, or over 30 % of them in repeated windows) and ``kept``.
    Empty and null texts fail the fixed rule."""
    rows = materialize(text_statistics(docs, text))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    return (robust_distances(rows, lang, source)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("distance") < FARTHEST)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")

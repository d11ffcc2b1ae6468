"""Robust multivariate outliers among document statistics, in Spark SQL only.

Every document is described by a few counts.  For each language and source
the centre and scatter of the transformed counts are estimated from the most
central part of its documents (minimum covariance determinant), refined by
concentration steps, so that junk does not widen the limits it is judged by.
Documents too far from their group by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.broadcast import bounded_broadcast
from ..session import stored
from .words import WHITE, read_corpus

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["length", "word_length", "symbols", "dup_lines", "repeats"]
#: Spread that every group is granted in each feature, so that one where a count never varies has limits too.
FLOORS = [1.0, 0.05, 0.05, 0.25, 0.15]
#: Median of the chi-square distribution with five degrees of freedom.
TYPICAL = 4.351
#: Groups whose estimates are broadcast, at under 1 KB each.
MAX_BROADCAST = 50_000


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of every text (NULL: none)."""
    text = F.coalesce("text", F.lit(""))
    blank = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    base = docs.select(
        "doc_id", "lang", "source",
        F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("lines"),
        F.filter(F.split(blank, " "), lambda x: x != "").alias("words"))
    base = base.withColumn("n_words", F.size("words").cast("long")) \
               .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    windows = F.expr("""if(n_words < 3, cast(array() as array<struct<h: bigint, i: int>>), sort_array(transform(
        sequence(0, cast(n_words as int) - 3),
        i -> named_struct('h', xxhash64(words[i], words[i + 1], words[i + 2]), 'i', i))))""")
    twice = F.expr("""filter(transform(windows, (x, k) -> if(
        (k > 0 and windows[greatest(k - 1, 0)].h = x.h)
        or (k + 1 < size(windows) and windows[least(k + 1, size(windows) - 1)].h = x.h), x.i, null)), i -> i is not null)""")
    covered = F.expr("size(array_distinct(flatten(transform(twice, i -> array(i, i + 1, i + 2)))))")
    return base.withColumn("windows", windows).withColumn("twice", twice) \
               .select("doc_id", "lang", "source", *COUNTS[:4], covered.cast("long").alias("n_repeat_words"))


def _features(counts: DataFrame) -> DataFrame:
    share = lambda a, b: F.sqrt(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    lines = F.col("n_dup_lines") / (F.col("n_dup_lines") + 1)
    values = [F.log1p("n_words"), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
              share("n_symbols", "word_chars"), lines, share("n_repeat_words", "n_words")]
    return counts.withColumns(dict(zip(FEATURES, [v.cast("double") for v in values])))


def _total(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def _per_group(groups: DataFrame) -> DataFrame:
    """One row per group, written once and broadcast if there are few enough, so that a large group stays spread."""
    return bounded_broadcast(stored(groups, "groups"), MAX_BROADCAST)


def _shrunk(groups: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Each value of a group, found from its ``n`` rows, after so many rows with its language's typical value are added.

    What is typical of a language is drawn towards all languages in the same way.
    """
    groups = stored(groups, "group-values")
    share = lambda c: F.col("n") / (F.col("n") + priors[c])
    typical = [(F.sum(share(c) * F.col(c)) / F.sum(share(c))).alias(c) for c in priors]
    langs = groups.groupBy(F.col("cell.lang").alias("lang")).agg(*typical, F.sum("n").alias("n"))
    overall = langs.agg(*typical).first()
    drawn = lambda c, to: share(c) * F.col(c) + (1 - share(c)) * to
    langs = langs.select("lang", *[drawn(c, F.lit(overall[c])).alias(f"_{c}") for c in priors])
    return groups.join(langs, F.col("cell.lang").eqNullSafe(F.col("lang"))) \
                 .select("cell", *[drawn(c, F.col(f"_{c}")).alias(c) for c in priors])


def _estimates(rows: DataFrame, centre_prior: float, prior: float) -> DataFrame:
    """Per cell the mean ``m_i`` and the inverse ``w_i_j`` of the scatter's Cholesky factor."""
    n = range(len(FEATURES))
    x = [F.col(f) for f in FEATURES]
    centre = {f"m_{i}": F.avg(x[i]) for i in n}
    scatter = {f"c_{i}_{j}": F.covar_pop(x[i], x[j]) for i in n for j in n if j <= i}
    table = _shrunk(rows.groupBy("cell").agg(F.count("*").alias("n"), *[v.alias(k) for k, v in (centre | scatter).items()]),
                    dict.fromkeys(centre, centre_prior) | dict.fromkeys(scatter, prior))
    for j in n:  # one column of the factor at a time
        inner = lambda i: _total([F.lit(0.0)] + [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)])
        table = table.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(
            F.col(f"c_{j}_{j}") + FLOORS[j] ** 2 - inner(j), F.lit(1e-9))))
        if j + 1 < len(FEATURES):
            table = table.withColumns({f"l_{i}_{j}": (F.col(f"c_{i}_{j}") - inner(i)) / F.col(f"l_{j}_{j}")
                                       for i in n if i > j})
    for i in n:  # and one row of its inverse
        row = {f"w_{i}_{j}": -_total([F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)])
               / F.col(f"l_{i}_{i}") for j in range(i)}
        table = table.withColumns(row | {f"w_{i}_{i}": 1 / F.col(f"l_{i}_{i}")})
    return table.select("cell", *[f"m_{i}" for i in n], *[f"w_{i}_{j}" for i in n for j in n if j <= i])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    away = [F.col(f) - F.col(f"m_{j}") for j, f in enumerate(FEATURES)]
    d2 = _total([F.pow(_total([F.col(f"w_{i}_{j}") * away[j] for j in range(i + 1)]), F.lit(2.0))
                 for i in range(len(FEATURES))])
    return rows.join(estimates, "cell").select(*rows.columns, d2.alias("d2"))


def distance_from_group(rows: DataFrame, core: float, steps: int, centre_prior: float, prior: float) -> DataFrame:
    """Add ``d2``, the squared robust distance of each row from its ``cell``, a struct of language and source.

    The first core are the rows near the medians; each step estimates centre
    and scatter from the core and takes the nearest ``core`` share of rows as
    the next.  Distances are scaled so that the typical row has the typical
    distance of a normal distribution.
    """
    medians = _per_group(rows.groupBy("cell").agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"_{f}") for f in FEATURES]))
    start = _total([F.pow((F.col(f) - F.col(f"_{f}")) / F.lit(s), F.lit(2.0)) for f, s in zip(FEATURES, FLOORS)])
    judged = rows.join(medians, "cell").select(*rows.columns, start.alias("d2"))
    for _ in range(steps):
        limits = _per_group(judged.groupBy("cell").agg(F.percentile_approx("d2", core, 1000).alias("limit")))
        near = judged.join(limits, "cell").filter(F.col("d2") <= F.col("limit"))
        judged = _with_distance(rows, _per_group(_estimates(near, centre_prior, prior)))
    scale = _shrunk(judged.groupBy("cell").agg(F.count("*").alias("n"), F.greatest(
        F.percentile_approx("d2", 0.5, 1000) / TYPICAL, F.lit(1.0)).alias("scale")), {"scale": prior})
    return judged.join(_per_group(scale), "cell").withColumn("d2", F.col("d2") / F.col("scale")).drop("scale")


def quality_verdicts(docs: DataFrame, limit: float = 35.9, core: float = 0.6, steps: int = 4,
                     centre_prior: float = 5.0, prior: float = 50.0) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``d2`` and ``kept`` for every document.

    ``limit`` is passed by one in a million rows of a normal distribution.
    Texts under 50 words, or with over half their words in repeated passages
    of three, fail at once and take no part in the estimates.  Every source of
    a language has its own estimate.  Its centre is drawn towards that of the
    language as by ``centre_prior`` more documents, its scatter as by
    ``prior``: they decide for a source with few documents and fade as it
    grows.  NULL languages and sources are groups like any other, NULL
    texts have no words, repeated rows are each judged, an empty table gives
    no rows.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(_features(text_counts(docs)).withColumns(
        {"base_failed": failed, "cell": F.struct("lang", "source")}), "text-counts")
    judged = distance_from_group(rows.filter(~F.col("base_failed")), core, steps, centre_prior, prior) \
        .withColumn("kept", F.col("d2") <= limit)
    rest = rows.filter("base_failed").withColumns({"d2": F.lit(None).cast("double"), "kept": F.lit(False)})
    out = ["doc_id", *COUNTS, "base_failed", "kept", "d2"]
    return judged.select(*out).unionByName(rest.select(*out))


def judged_corpus(spark, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    return quality_verdicts(read_corpus(spark, root))

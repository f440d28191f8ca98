"""Text quality by robust statistics: documents far from what is usual for their language and source.

Every document gets a vector of transformed text statistics. For each language and source the
minimum covariance determinant (MCD) estimate finds the centre and covariance of the most compact
half of the documents, which odd documents can't pull away while they are fewer than the others, and
documents with a large Mahalanobis distance from it are rejected. The fewer documents a group has, the
more its estimate leans on that of its language. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import stage

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
#: Base rule: at most this percentage of the words may lie in repeated 5-word windows.
MAX_REPEAT_PERCENT = 20

#: Share of a group that the estimate rests on, and its concentration steps.
CORE_SHARE = 0.5
STEPS = 4
#: What makes the covariance of the nearest half of five normal statistics that of all.
CORE_SCALE = 1.91
#: What all documents of a language say about one of its sources counts as much as so many of the
#: source's own documents; the same holds for the whole table and a language. It is high enough that a
#: document alone in its group can be rejected.
PRIOR_DOCS = 100
#: Parts that the documents of a group are joined with its estimate in, so that none fills one task.
PARTS = 64
#: The transformed statistics, each with the least standard deviation that counts as spread. The
#: floors keep a statistic that is nearly constant in a group from rejecting small departures.
FEATURES = {"log_words": 0.5, "word_length": 0.4, "symbol_share": 0.05, "dup_line_share": 0.08, "repeat_share": 0.08}
#: Squared distance beyond which a document is an outlier: for five normal statistics one in about
#: three million lies further out, which leaves room for the heavier tails of real text.
CUTOFF = 40.0


def word_list(text: str | Column = "text") -> Column:
    """The words of a text: runs of anything but space and ``\\t \\n \\v \\f \\r``; null has none."""
    return F.array_remove(F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _windows(words: str) -> Column:
    """A 64-bit hash of each run of five words."""
    at = F.when(F.size(words) >= WINDOW_WORDS, F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW_WORDS)]))


def _repeated_words(ordered: str) -> Column:
    """Words in windows found twice or more, from (hash, place) pairs in order: equal neighbours
    are the repeated windows, and in text order their union is measured."""
    at = lambda i: F.get(F.col(ordered), i)["h"]
    repeated = F.filter(ordered, lambda x, i: F.coalesce(x["h"] == at(i - 1), F.lit(False)) | F.coalesce(x["h"] == at(i + 1), F.lit(False)))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(starts, zero, lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW_WORDS))).alias("n"), i.alias("last")), lambda s: s["n"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with word, symbol and repetition counts of the whole text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in
    5-word windows that the text holds twice or more. All are 0 for a null text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    keep = [c for c in docs.columns if c != "text"]
    counted = docs.select(*keep, word_list(text).alias("_words"), lines.alias("_lines"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    hashed = counted.select(*keep, "n_symbols", F.size("_words").cast("long").alias("n_words"),
                            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                            _windows("_words").alias("_windows"))
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = hashed.withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(pairs)))
    return ordered.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(_repeated_words("_ordered"), F.lit(0).cast("long")).alias("n_repeat_words"))


def _transformed() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "log_words": F.log(words), "word_length": F.col("word_chars") / words, "symbol_share": F.sqrt(F.col("n_symbols") / words),
        "dup_line_share": F.sqrt(F.col("n_dup_lines") / words), "repeat_share": F.sqrt(F.col("n_repeat_words") / words),
    }


def _with_distance(rows: DataFrame) -> DataFrame:
    """``rows`` with ``distance``: ``L z = x - centre`` is solved from the factor columns ``l_i_j``."""
    names = list(FEATURES)
    for i, name in enumerate(names):
        z = F.col(name) - F.col(f"c_{i}")
        for j in range(i):
            z = z - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        rows = rows.withColumn(f"z_{i}", z / F.col(f"l_{i}_{i}"))
    return rows.withColumn("distance", sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(1, len(names))), F.col("z_0") * F.col("z_0")))


def _factors(params: DataFrame) -> DataFrame:
    """The Cholesky factor ``l_i_j`` of each group's covariance ``v_i_j``, floors included."""
    for i, floor in enumerate(FEATURES.values()):
        for j in range(i + 1):
            rest = F.col(f"v_{i}_{j}") + (floor * floor if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            params = params.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return params.drop(*[f"v_{i}_{j}" for i in range(len(FEATURES)) for j in range(i + 1)])


def _in_parts(groups: DataFrame) -> DataFrame:
    """Each row of ``groups`` once for each part of its documents."""
    return groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<long>")))


def _shortest_half(percentiles: str) -> Column:
    """``length`` and ``low`` end of the shortest interval with half of the values, from percentiles 0 to 100."""
    at = lambda i: F.get(F.col(percentiles), i)
    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(50)), lambda i: F.struct((at(i + 50) - at(i)).alias("length"), at(i).alias("low"))))


def mcd_estimates(rows: DataFrame) -> DataFrame:
    """Size ``n``, centre ``c_i`` and covariance ``v_i_j`` of the features for each ``_group`` of ``rows``, which come with their ``_part``.

    It starts from the shortest interval that holds half of each statistic's values, which lies among
    the usual documents even where a large minority is odd in the same way. Each step then takes the mean and covariance of the
    ``CORE_SHARE`` of the group that lies nearest, which never makes their determinant larger.
    """
    names = list(FEATURES)
    percentiles = rows.groupBy("_group").agg(*[F.percentile_approx(n, [p / 100 for p in range(101)], 1000).alias(n) for n in names])
    halves = stage(percentiles.select("_group", *[_shortest_half(n).alias(n) for n in names]), "mcd")
    params = halves.select("_group", *[(F.col(n)["low"] + F.col(n)["length"] / 2).alias(f"c_{i}") for i, n in enumerate(names)], *[
        (F.pow(F.col(n)["length"] / 1.35, 2) if i == j else F.lit(0.0)).alias(f"v_{i}_{j}") for i, n in enumerate(names) for j in range(i + 1)])
    for _ in range(STEPS):
        near = _with_distance(rows.join(_in_parts(stage(_factors(params.drop("n")), "mcd")), ["_group", "_part"]))
        cuts = stage(near.groupBy("_group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("_cut"), F.count("*").alias("n")), "mcd")
        params = near.join(_in_parts(cuts), ["_group", "_part"]).filter("distance <= _cut").groupBy("_group").agg(
            F.first("n").alias("n"), *[F.avg(n).alias(f"c_{i}") for i, n in enumerate(names)],
            *[(CORE_SCALE * F.covar_pop(names[i], names[j])).alias(f"v_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])
    return stage(params, "mcd")


def _leaning(groups: DataFrame, estimates: DataFrame, by: str) -> DataFrame:
    """``groups`` with their estimates so far (or none yet) as the prior of those of the groups named in column ``by``.

    Centre and covariance are those of a mixture of both, so the distance between the two centres
    counts as spread: a small source that is unusual as a whole is not rejected for it.
    """
    size = len(FEATURES)
    own = estimates.select(F.col("_group").alias(by), *[F.col(c).alias(f"own_{c}") for c in estimates.columns if c != "_group"])
    both = groups.join(own, by)
    if "c_0" not in groups.columns:
        return both.select(*groups.columns, *[F.col(f"own_{c}").alias(c) for c in estimates.columns if c not in ("_group", "n")])
    share = F.col("own_n") / (F.col("own_n") + PRIOR_DOCS)
    mixed = lambda c: share * F.col(f"own_{c}") + (1 - share) * F.col(c)
    apart = [F.col(f"own_c_{i}") - F.col(f"c_{i}") for i in range(size)]
    return both.select(*[c for c in groups.columns if c[:2] not in ("c_", "v_")], *[mixed(f"c_{i}").alias(f"c_{i}") for i in range(size)],
                       *[(mixed(f"v_{i}_{j}") + share * (1 - share) * apart[i] * apart[j]).alias(f"v_{i}_{j}") for i in range(size) for j in range(i + 1)])


def quality(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The statistics of every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) and two verdicts.

    ``base_failed``: fewer than 10 words, or over 20 % of the words in repeated 5-word windows.
    ``kept``: passed the base rules and lies within ``cutoff`` of its group's centre (``distance``,
    squared). A group is a language and source, of which null is a value of its own. Every group has an
    estimate, which leans on that of its language, and this on that of the whole table, by
    ``PRIOR_DOCS``. ``distance`` is null only where no document of the group passes the base rules.
    Repeated rows are repeated in the result; an empty table gives no rows.
    """
    own, lang = F.to_json(F.struct(F.col("lang"), F.col("source"))), F.to_json(F.struct(F.col("lang").alias("all_of")))
    counted = text_statistics(docs.select("doc_id", "text", own.alias("_own"), lang.alias("_lang"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("_part")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = stage(counted.withColumn("base_failed", failed).withColumns(_transformed()), "text-statistics")
    passed = stats.filter("not base_failed").withColumn("_all", F.lit("all"))
    levels = ["_all", "_lang", "_own"]
    estimates = mcd_estimates(passed.select(F.explode(F.array(*levels)).alias("_group"), "_part", *FEATURES))
    groups = passed.select(*levels).distinct()
    for level in levels:
        groups = _leaning(groups, estimates, level)
    factors = _in_parts(stage(_factors(groups.drop("_all", "_lang")), "groups"))
    judged = _with_distance(stats.drop("_lang").join(factors, ["_own", "_part"], "left"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))).alias("kept"), "distance")

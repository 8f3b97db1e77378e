"""Numeric grounding of report texts against per-run fact documents.

Every number quoted in a text must be an exempt small integer or year, or lie
within a tolerance band of some rounded or percentage form of a number in its
run's facts. The band condition becomes an equi-join: numbers are keyed by
(run, magnitude class, bucket), and each fact variant is replicated into the
few buckets its band covers, so no run's texts meet all of its variants in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedling.functions.json_text import one_json_value
from seedling.functions.numbers import JSON_TOKEN, clean_json, number_tokens, round_half_even

REQUIRED_SECTIONS = ["## Summary", "## Data", "## Models", "## Baselines", "## Errors", "## Risks", "## Next steps"]
# Integers that pass without a matching fact: 0-10, 20, 30, 80, 100 and years 2000-2100.
EXEMPT_INTEGERS = list(range(0, 11)) + [20, 30, 80, 100]
EXEMPT_YEARS = (2000, 2100)
ROUND_PLACES = [4, 3, 2, 1]
MIN_TOLERANCE = 0.05
RELATIVE_TOLERANCE = 0.005
MAX_MISS_SHARE = 0.1
SHOWN_MISSES = 6


def text_numbers(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, pos, token, value``: every number token in text order, repeats kept."""
    return texts.select(key, F.posexplode(number_tokens(F.col(text))).alias("_p", "token")).select(
        key, (F.col("_p") + 1).cast("int").alias("pos"), "token", F.col("token").cast("double").alias("value")
    )


def fact_numbers(facts: DataFrame, key: str = "run_id", doc: str = "fact_json") -> DataFrame:
    """``key, value``: every number of each parsable fact document, inside strings too; keys excluded."""
    cleaned = facts.select(key, clean_json(F.col(doc)).alias("_doc")).filter(one_json_value(F.col("_doc")).isNotNull())
    tokens = cleaned.select(key, F.explode(F.regexp_extract_all(F.col("_doc"), F.lit(JSON_TOKEN), 0)).alias("_t"))
    is_string = F.startswith(F.col("_t"), F.lit('"'))
    is_key = is_string & F.endswith(F.col("_t"), F.lit(":"))
    numbers = tokens.filter(~is_string).select(key, F.col("_t").cast("double").alias("value"))
    strings = tokens.filter(is_string & ~is_key).select(
        key, F.variant_get(F.parse_json(F.col("_t")), "$", "string").alias("_s")
    )
    in_strings = strings.select(key, F.explode(number_tokens(F.col("_s"))).alias("_n")).select(
        key, F.col("_n").cast("double").alias("value")
    )
    return numbers.unionByName(in_strings).filter(F.col("value").isNotNull() & ~F.isnan("value")).distinct()


def grounding_variants(numbers: DataFrame, key: str = "run_id") -> DataFrame:
    """``key, variant``: each value, 100x when in [-1, 1], and their roundings to 4..1 places and integers."""
    v = F.col("value")
    bases = numbers.select(key, F.explode(F.array(v, F.when((v >= -1) & (v <= 1), v * 100.0))).alias("b")).filter(
        F.col("b").isNotNull()
    )
    b = F.col("b")
    forms = [b] + [round_half_even(b, F.lit(p)) for p in ROUND_PLACES]
    forms.append(F.when(F.abs(b) >= 1, round_half_even(b, F.lit(0))))
    return bases.select(key, F.explode(F.array(*forms)).alias("variant")).filter(F.col("variant").isNotNull()).distinct()


def _magnitude(x: F.Column) -> F.Column:
    return F.floor(F.log10(F.greatest(F.abs(x), F.lit(1.0)))).cast("int")


def _width(m: F.Column) -> F.Column:
    return F.lit(MIN_TOLERANCE) * F.pow(F.lit(10.0), m)


def band_keys(variants: DataFrame, key: str = "run_id") -> DataFrame:
    """Each variant with every (magnitude class, bucket) that its tolerance band touches."""
    c = F.col("variant")
    tol = F.greatest(F.lit(MIN_TOLERANCE), F.lit(RELATIVE_TOLERANCE) * F.abs(c))
    lo, hi = c - tol, c + tol
    low_abs = F.when((lo <= 0) & (hi >= 0), F.lit(0.0)).otherwise(F.least(F.abs(lo), F.abs(hi)))
    high_abs = F.greatest(F.abs(lo), F.abs(hi))
    with_band = variants.select(key, "variant", tol.alias("tol"), lo.alias("_lo"), hi.alias("_hi"),
                                F.explode(F.sequence(_magnitude(low_abs), _magnitude(high_abs))).alias("mag"))
    return with_band.select(
        key, "variant", "tol", "mag",
        F.explode(F.sequence(F.floor(F.col("_lo") / _width(F.col("mag"))), F.floor(F.col("_hi") / _width(F.col("mag"))))).alias("bucket"),
    )


def _finite(x: F.Column) -> F.Column:
    """Digit runs beyond the range of a double become infinite: they match no fact."""
    return F.abs(x) < F.lit(float("inf"))


def is_exempt(x: F.Column) -> F.Column:
    integral = x == F.floor(x)
    return integral & (x.isin([float(i) for i in EXEMPT_INTEGERS]) | x.between(EXEMPT_YEARS[0], EXEMPT_YEARS[1]))


def grounded_numbers(numbers: DataFrame, variants: DataFrame, key: str = "doc_id", run: str = "run_id") -> DataFrame:
    """Adds ``grounded`` to ``key, run, pos, token, value`` rows: exempt or within a variant's band."""
    x = F.col("value")
    keyed = numbers.filter(_finite(x)).withColumn("mag", _magnitude(x)).withColumn("bucket", F.floor(x / _width(F.col("mag"))))
    bands = band_keys(variants.filter(_finite(F.col("variant"))), run)
    hits = (
        keyed.join(bands, [run, "mag", "bucket"])
        .filter(F.abs(F.col("value") - F.col("variant")) <= F.col("tol"))
        .select(key, "pos")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    out = numbers.join(hits, [key, "pos"], "left")
    return out.withColumn("grounded", is_exempt(x) | F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def grounding_verdict(texts: DataFrame, variants: DataFrame, key: str = "doc_id", run: str = "run_id") -> DataFrame:
    """Per text: numbers, misses, ok (misses at most a tenth of numbers) and the first six missed tokens."""
    nums = text_numbers(texts, key).join(texts.select(key, run), key)
    judged = grounded_numbers(nums, variants, key, run)
    counts = judged.groupBy(key).agg(F.count(F.lit(1)).alias("numbers"), F.count_if(~F.col("grounded")).alias("misses"))
    first = Window.partitionBy(key).orderBy("pos")
    shown = (
        judged.filter(~F.col("grounded"))
        .withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") <= SHOWN_MISSES)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("_m"))
    )
    out = texts.select(key).join(counts, key, "left").join(shown, key, "left")
    numbers = F.coalesce(F.col("numbers"), F.lit(0)).cast("bigint")
    misses = F.coalesce(F.col("misses"), F.lit(0)).cast("bigint")
    return out.select(
        key, numbers.alias("numbers"), misses.alias("misses"),
        (misses <= F.lit(MAX_MISS_SHARE) * numbers).alias("ok"),
        F.coalesce(F.transform(F.col("_m"), lambda m: m["token"]), F.array().cast("array<string>")).alias("first_misses"),
    )


def required_sections(texts: DataFrame, key: str = "doc_id", sections: list[str] | None = None) -> DataFrame:
    """Per text: required headings it lacks (in order), heading line count and completeness."""
    sections = sections or REQUIRED_SECTIONS
    missing = F.filter(F.array(*[F.lit(s) for s in sections]), lambda h: ~F.contains(F.col("text"), h))
    headings = F.regexp_count(F.col("text"), F.lit(r"(?md)^## ")).cast("int")
    return texts.select(key, missing.alias("missing"), headings.alias("headings")).withColumn(
        "complete", F.size("missing") == 0
    )


def parsed_runs(facts: DataFrame, doc: str = "fact_json") -> DataFrame:
    """The rows of ``facts`` whose document is JSON; a bare NaN counts as null."""
    return facts.filter(one_json_value(clean_json(F.col(doc))).isNotNull())


def model_metrics(facts: DataFrame, metrics: list[str], key: str = "run_id", doc: str = "fact_json") -> DataFrame:
    """``key, ordinal, model, metric, value`` from each document's ``models`` object, in listed order.

    A value is a number or the ``mean`` of a ``{mean, std}`` object.
    """
    cleaned = facts.select(key, clean_json(F.col(doc)).alias("_doc")).filter(one_json_value(F.col("_doc")).isNotNull())
    models_json = F.get_json_object(F.col("_doc"), "$.models")
    per_model = cleaned.select(
        key, F.from_json(models_json, "map<string,string>").alias("_m"), F.json_object_keys(models_json).alias("_k")
    ).select(key, "_m", F.posexplode("_k").alias("ordinal", "model"))
    raw = F.from_json(F.col("_m")[F.col("model")], "map<string,string>")
    rows = per_model.select(key, "ordinal", "model", raw.alias("_r")).select(
        key, "ordinal", "model", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col("_r")[m].alias("_v")) for m in metrics])).alias("_x")
    ).select(key, "ordinal", "model", "_x.metric", "_x._v")
    value = F.coalesce(F.col("_v").try_cast("double"), F.get_json_object(F.col("_v"), "$.mean").try_cast("double"))
    return rows.select(key, "ordinal", "model", "metric", F.when(~F.isnan(value), value).alias("value"))


def model_leaderboard(values: DataFrame, runs: DataFrame, metrics: list[str], key: str = "run_id") -> DataFrame:
    """Per run of ``runs`` and metric: the model with the largest value (first listed on ties), null when none.

    A run without models has a row with no winner for each metric.
    """
    every = runs.select(key).distinct().withColumn("metric", F.explode(F.array(*map(F.lit, metrics))))
    values = every.join(values, [key, "metric"], "left")
    order = Window.partitionBy(key, "metric").orderBy(F.col("value").desc_nulls_last(), F.col("ordinal").asc())
    best = values.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1)
    return best.select(key, "metric", F.when(F.col("value").isNotNull(), F.col("model")).alias("winner"), "value")


def metric_reconcile(values: DataFrame, run_a: str, run_b: str, key: str = "run_id", tolerance: float = 0.002) -> DataFrame:
    """Per (model, metric) in either run: a, b, b - a, ok within tolerance, and the overall verdict."""
    a = values.filter(F.col(key) == run_a).select("model", "metric", F.col("value").alias("a"))
    b = values.filter(F.col(key) == run_b).select("model", "metric", F.col("value").alias("b"))
    joined = a.join(b, ["model", "metric"], "full_outer").filter(F.col("a").isNotNull() | F.col("b").isNotNull())
    diff = F.col("b") - F.col("a")
    ok = F.coalesce(F.abs(diff) < tolerance, F.lit(False))
    out = joined.select("model", "metric", "a", "b", diff.alias("diff"), ok.alias("ok"))
    verdict = out.agg(F.coalesce(F.bool_and("ok"), F.lit(True)).alias("verdict"))
    return out.crossJoin(verdict)

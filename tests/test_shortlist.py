"""The explained shortlist, the numbers of a run document and saved projections, against plain readings of their rules."""

import random

import pytest
from pyspark.sql import functions as F

from seedling.operators import embeddings, shortlist
from seedling.operators import features as feat


def _rows(spark, n, seed):
    """Made-up feature rows, some with equal names and signals."""
    pick = random.Random(seed)
    rows = [(i, f"owner/{pick.randint(0, n // 2)}", *[pick.choice([0, 0, 1, 3, 9, 40]) for _ in feat.FEATURES]) for i in range(n)]
    frame = spark.createDataFrame(rows, "line_id long, _full_name string, " + ", ".join(f"{f} long" for f in feat.FEATURES))
    return frame.withColumns({f: (F.col(f) > 0).cast("int") for f in feat.INDICATORS}).withColumns(
        {"_language": F.lit("Go"), "_current_stars": F.lit(1).cast("long"), "_created_at": F.lit(None).cast("timestamp")}
    )


def _median(values):
    values = sorted(values)
    return (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2


def test_shortlist_explains_its_scores(spark):
    cohort, training = _rows(spark, 60, 1), _rows(spark, 80, 2)
    got = shortlist.explained_shortlist(cohort, training).orderBy("rank").collect()
    fresh, known = ([r.asDict() for r in x.collect()] for x in (cohort, training))
    t = lambda x: x / (abs(x) + 8)
    score = lambda r: round(sum(t(r[s]) for s in shortlist.SIGNALS) / 8, 6)
    best = sorted(fresh, key=lambda r: (-score(r), r["_full_name"], r["line_id"]))[:10]
    cuts = sorted(map(score, known))

    def quantile(q):
        place = q * (len(cuts) - 1)
        low = int(place)
        return round(cuts[low] + (place - low) * (cuts[min(low + 1, len(cuts) - 1)] - cuts[low]), 6)

    for rank, (row, expected) in enumerate(zip(got, best, strict=True), 1):
        assert (row["rank"], row["full_name"]) == (rank, expected["_full_name"])
        assert row["attention_score"] == pytest.approx(score(expected), abs=2e-6)
        tier = next((name for name, q in (("deep_dive", 0.8), ("try", 0.6), ("watch", 0.4)) if score(expected) >= quantile(q)), "ignore")
        assert row["action"] == tier
        assert row["signals"].asDict() == {s: expected[s] for s in shortlist.SIGNALS}
        gains = [((t(expected[s]) - sum(t(r[s]) for r in known) / len(known)) / 8, -i, s) for i, s in enumerate(shortlist.SIGNALS)]
        raised = [s for gain, _, s in sorted(gains, reverse=True)[:5] if gain > 0.005 and expected[s] > 0][:3]
        if raised:
            assert [e["name"] for e in row["explanation"]] == raised
        for e in row["explanation"]:
            median = _median([r[e["name"]] for r in known])
            flag = e["name"] in feat.INDICATORS or not median
            assert e["ratio"] == (None if flag else pytest.approx(expected[e["name"]] / median))


def test_shortlist_takes_any_score_and_needs_all_features(spark):
    cohort = _rows(spark, 20, 3)
    by_id = shortlist.explained_shortlist(cohort, cohort, 3, lambda rows: rows.withColumn("attention_score", F.col("line_id") / 100.0))
    assert [r["attention_score"] for r in by_id.orderBy("rank").collect()] == [0.19, 0.18, 0.17]
    with pytest.raises(feat.MissingFeatureError):
        shortlist.explained_shortlist(cohort.drop("issues_30d"), cohort)


def test_reloaded_projection_gives_the_same_components(spark, tmp_path):
    pick = random.Random(4)
    rows = [(i, [pick.gauss(0, 1 + j) for j in range(6)]) for i in range(50)]
    rows += [(60, rows[0][1]), (61, [0.0] * 6)]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    fitted = embeddings.Projection.fit(frame, "vector", 6, 3)
    fitted.save(spark, str(tmp_path / "projection"))
    first, again = ({r["id"]: tuple(r)[2:] for r in p.apply(frame, "vector").collect()} for p in (fitted, embeddings.Projection.load(spark, str(tmp_path / "projection"))))
    assert first == again and first[0] == first[60]
    spread = [sum(v[k] ** 2 for v in first.values()) for k in range(3)]
    assert spread == sorted(spread, reverse=True) and all(abs(sum(v[k] for v in first.values())) < 1e-9 for k in range(3))

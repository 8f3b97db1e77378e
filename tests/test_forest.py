"""The forest: unpruned trees, the rows they draw, votes by fold, and a saved copy that scores alike."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seedling.operators import forest


def _table(spark, n, seed):
    """Made-up rows whose label follows one of three features."""
    random = np.random.default_rng(seed)
    x = random.integers(0, 20, (n, 3))
    rows = [(i, *map(int, r), int(r[0] + random.normal(0, 4) > 12), i % 3) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "key long, a long, b long, c long, y int, fold int")


def test_a_tree_separates_all_rows_that_differ():
    random = np.random.default_rng(1)
    bins = np.unique(random.integers(0, 30, (3000, 4)), axis=0).astype(np.uint8)
    cuts = [list(range(30))] * 4
    for y, weights in ((random.integers(0, 2, len(bins)), (0.7, 2.0)), (random.random(len(bins)), (1.0, 1.0))):
        nodes, gains = forest.grow_tree(bins, y.astype(float), np.ones(len(bins)), cuts, 4, weights, None, random)
        assert np.allclose(forest.tree_values(nodes, bins), y) and (gains > 0).all()
        inner = nodes[nodes["left"] >= 0]
        assert np.allclose(nodes["cover"][inner["left"]] + nodes["cover"][inner["left"] + 1], inner["cover"])


def test_every_row_of_a_large_table_is_drawn(spark, monkeypatch):
    monkeypatch.setattr(forest, "TREE_ROWS", 20)
    fitted = forest.ForestRecipe(num_trees=50, balanced=False)(_table(spark, 1000, 2), ["a", "b", "c"], "y")
    drawn = [np.frombuffer(r["nodes"], forest.NODE)["cover"][0] for r in fitted.trees.collect()]
    assert len(drawn) == 50 and max(drawn) < 250
    assert sum(drawn) == pytest.approx(forest.ROW_TREES * 1000, rel=0.05)


def test_held_out_rows_and_a_reloaded_forest(spark, tmp_path):
    table, names, recipe = _table(spark, 600, 3), ["a", "b", "c"], forest.ForestRecipe(num_trees=30)
    held = {r["key"]: r["score"] for r in recipe.held_out(table, names, "y", [0, 1, 2], "fold").collect()}
    alone = recipe.fit(table.filter("fold != 1").withColumn("fold", F.lit(0)), names, "y").score(table.filter("fold = 1"))
    alone = {r["key"]: r["score"] for r in alone.collect()}
    assert len(held) == 600 and len(alone) == 200
    assert np.corrcoef([held[k] for k in alone], list(alone.values()))[0, 1] > 0.9
    fitted = recipe(table, names, "y")
    assert sum(fitted.importances()) == pytest.approx(1) and np.argmax(fitted.importances()) == 0
    fitted.save(str(tmp_path / "forest"))
    again = forest.Forest.load(spark, str(tmp_path / "forest"))
    first, second = ({r["key"]: r["score"] for r in f.score(table).collect()} for f in (fitted, again))
    assert first == second

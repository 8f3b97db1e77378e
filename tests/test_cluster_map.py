"""The map of snapshots: laws of its coordinates, variance shares and clusters."""

import numpy as np

from seedling.operators.features import FEATURES
from seedling.plans import backtest


def test_map_agrees_with_an_eigendecomposition(spark, tiny):
    z = backtest.standardized_features(spark, tiny).select("line_id", *FEATURES).toPandas().set_index("line_id").sort_index().to_numpy(float)
    rows = backtest.cluster_map(spark, tiny).orderBy("line_id").toPandas()
    assert len(rows) == len(z)
    values = np.linalg.eigvalsh(np.cov(z.T))[::-1]
    shares = rows[["explained_1", "explained_2"]].drop_duplicates().to_numpy()
    assert np.allclose(shares, [values[:2] / values.sum()])
    assert np.allclose(rows[["pc1", "pc2"]].var(ddof=0) / z.var(axis=0).sum(), shares[0])

    clusters = rows["cluster"].to_numpy()
    centres = np.array([z[clusters == c].mean(axis=0) for c in range(clusters.max() + 1)])
    distance = np.linalg.norm(z[:, None] - centres, axis=2)
    assert np.allclose(distance[np.arange(len(z)), clusters], distance.min(axis=1), atol=1e-6)
    rates = rows.groupby("cluster")["is_top20"].mean()
    assert list(rates) == sorted(rates, reverse=True)

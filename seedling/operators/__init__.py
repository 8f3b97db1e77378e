"""DataFrame operators: cohort selection, point-in-time joins, features, labels,
splits, ranking metrics, models, diagnostics, scoring and grounding."""

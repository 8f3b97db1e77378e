"""seedling: early-signal backtesting and ranking on Spark.

Given an entity table (repositories), an event log (commits, issues), versioned
documents (README revisions) and later outcomes (star counts), seedling builds
point-in-time features from each entity's first days, labels the later top
performers, cross-validates MLlib models against simple baselines, diagnoses
where they fail, scores fresh cohorts into an explained shortlist and checks the
numbers quoted in report texts against the computed facts.

Every operator is a ``DataFrame -> DataFrame`` function; nothing is collected to
the Spark driver beyond scalar statistics and fitted models.
"""

__version__ = "0.1.0"

"""How likely a new lead is to convert within 90 days, learned from leads whose 90 days are over.

A logistic regression over what is known when a lead is created. Its attributes are hashed, so nothing has to be
collected to encode them, and a value never seen before is no error.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.operators import filters as flt
from leadscope.plans.jobs import default_output
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.sources.tables import flag, tables_of

ATTRIBUTES = ("product", "country", "crm_region", "channel", "traffic_group", "theme", "campaign_type", "landing_url")
WINDOW_DAYS = 90
HASHED = 1 << 12


def _created() -> Column:
    return dates.parse_crm_date("created_text")


def won_in_time(rules: Rules = DEFAULT_RULES) -> Column:
    """Whether a lead converted 0 to 90 days after it was created."""
    days = F.date_diff(dates.parse_crm_date("conversion_text"), _created())
    return (flag(flt.converted(rules)) == 1) & F.coalesce(days.between(0, WINDOW_DAYS), F.lit(False))


def _known_at_creation(leads: DataFrame) -> DataFrame:
    """``leads`` with one text column per attribute, a missing value being a value of its own."""
    return leads.select("*", *[F.coalesce(c, F.lit("")).alias(f"known_{c}") for c in ATTRIBUTES])


def fit_conversion_model(leads: DataFrame, start: str, rules: Rules = DEFAULT_RULES) -> PipelineModel | None:
    """Learn from the qualified leads whose 90 days ended before ``start``; None where none or all of them converted.

    Neither leads created from ``start`` on nor conversions from then on have any part in it.
    """
    past = leads.where(flt.qualified_lead(rules) & (F.date_add(_created(), WINDOW_DAYS) < F.lit(start).cast("date")))
    rows = _known_at_creation(past.withColumn("label", won_in_time(rules).cast("double")))
    rows = rows.select("label", *[f"known_{c}" for c in ATTRIBUTES]).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        hasher = FeatureHasher(inputCols=[f"known_{c}" for c in ATTRIBUTES], outputCol="features", numFeatures=HASHED)
        regression = LogisticRegression(regParam=0.01, standardization=False, maxIter=50)
        return PipelineModel([hasher, regression.fit(hasher.transform(rows))])
    finally:
        rows.unpersist()


def score_leads(leads: DataFrame, model: PipelineModel | None, start: str, as_of: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score the qualified leads created from ``start`` to ``as_of``: ID, created, score (0 to 1) and outcome.

    The outcome is null while a lead's 90 days aren't over by ``as_of``. Without a model every score is 0.
    """
    new = leads.withColumn("created", _created()).where(flt.qualified_lead(rules))
    new = new.where(F.col("created").between(F.lit(start).cast("date"), F.lit(as_of).cast("date")))
    over = F.date_add("created", WINDOW_DAYS) <= F.lit(as_of).cast("date")
    new = _known_at_creation(new.withColumn("outcome", F.when(over, won_in_time(rules))))
    if model is None:
        scored, score = new, F.lit(0.0)
    else:
        scored, score = model.transform(new), vector_to_array("probability")[1]
    return scored.select(F.col("lead_id").alias("ID"), "created", score.alias("score"), "outcome")


def score_report(scores: DataFrame) -> DataFrame:
    """How good the scores of leads with a known outcome are, in one row.

    leads, won_pct and expected_pct (the mean score): equal when calibrated. ranking: the share of pairs of a converted
    and another lead in which the converted one scores higher, ties counting half; null without such pairs.
    Leads are counted per score (to a millionth) first, so only distinct scores are put in order.
    """
    known = scores.where(F.col("outcome").isNotNull())
    levels = known.groupBy(F.round("score", 6).alias("level")).agg(
        F.count("*").alias("n"), F.count_if("outcome").alias("won"), F.sum("score").alias("expected")
    )
    lost = F.col("n") - F.col("won")
    below = F.coalesce(F.sum(lost).over(Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.withColumn("pairs", F.col("won") * (below + lost / 2))
    won, n = F.sum("won"), F.sum("n")
    return levels.agg(
        F.coalesce(n, F.lit(0)).alias("leads"),
        F.try_divide(100 * won, n).alias("won_pct"),
        F.try_divide(100 * F.sum("expected"), n).alias("expected_pct"),
        F.try_divide(F.sum("pairs"), won * (n - won)).alias("ranking"),
    )


def lead_scoring_job(
    spark: SparkSession, root, start: str = "2026-01-01", as_of: str = "2026-09-30", store: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit the model, keep it, and score the leads created since ``start``.

    ``store``, a new folder, receives ``model``, which ``PipelineModel.load`` reads to score later
    leads with :func:`score_leads`, the ``scores`` returned, and their ``report``.
    """
    store = store or default_output(spark, "lead_scores")
    leads = tables_of(spark, root).leads()
    model = fit_conversion_model(leads, start, rules)
    if model is not None:
        model.save(f"{store}/model")
    score_leads(leads, model, start, as_of, rules).write.parquet(f"{store}/scores")
    scores = spark.read.parquet(f"{store}/scores")
    score_report(scores).write.parquet(f"{store}/report")
    return scores

"""Estimate the treatment effect of randomly assigned retention offers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, sqrt, try_divide, when

from lapsewatch.schema import LABEL_COL, USER_COL

ARMS = {"treated": "treatment", "control": "control"}


def offer_effects(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each arm's churn rate, their difference and its standard error per campaign.

    A negative ``effect`` means the offer reduced churn. Accounts without a label are excluded.
    """
    arm = col("arm")
    enrolled_df = accounts.filter(
        col("campaign").isNotNull() & arm.isin(*ARMS.values())
    )
    arm_sizes = [
        count_if(arm == value).alias(f"{name}_users") for name, value in ARMS.items()
    ]
    churn_rates = [
        avg(when(arm == value, col(LABEL_COL))).alias(f"{name}_rate")
        for name, value in ARMS.items()
    ]
    variance = sum(
        try_divide(col(f"{name}_rate") * (1 - col(f"{name}_rate")), f"{name}_users")
        for name in ARMS
    )
    return (
        enrolled_df.join(labels, USER_COL)
        .groupBy("campaign")
        .agg(*arm_sizes, *churn_rates)
        .withColumn("effect", col("treated_rate") - col("control_rate"))
        .withColumn("std_error", sqrt(variance))
    )

"""One forecast out of many models', weighted by how well they forecast together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.session import ship_with_tasks

ship_with_tasks(__name__)

TEAM_GAME = ("game_id", "team_id")


def fit_weights(rows: DataFrame) -> dict[str, float]:
    """Weight of every model in ``rows`` (model, game_id, team_id, predicted_pts, pts).

    The weights minimize the squared error of the weighted sum, plus their own
    squared distance from equal shares, which keeps them defined when models
    agree. A model without a forecast for a team game stands there with the
    mean of the others. Each task reduces its team games to one small matrix
    of sums, so the Spark driver only sees models x models numbers.
    """
    names = [r.model for r in rows.select("model").distinct().orderBy("model").collect()]
    if not names:
        return {}
    k = len(names)
    forecasts = F.map_from_entries(F.collect_list(F.struct("model", "predicted_pts")))
    games = rows.groupBy(*TEAM_GAME).agg(
        forecasts.alias("forecasts"), F.avg("predicted_pts").alias("mean"), F.first("pts").alias("pts"))
    inputs = F.transform(F.array(*[F.lit(n) for n in names]),
                         lambda n: F.coalesce(F.try_element_at("forecasts", n), F.col("mean")))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k + 1))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                total += x.T @ np.column_stack([x, batch["pts"]])
        row, column = np.indices(total.shape)
        yield pd.DataFrame({"row": row.ravel(), "column": column.ravel(), "value": total.ravel()})

    sums = (games.select(inputs.alias("x"), F.col("pts").cast("double").alias("pts"))
            .mapInPandas(products, "row int, column int, value double")
            .groupBy("row", "column").agg(F.sum("value").alias("value")).collect())
    total = np.zeros((k, k + 1))
    for r in sums:
        total[r["row"], r["column"]] = r["value"]
    weights = np.linalg.solve(total[:, :k] + np.eye(k), total[:, k] + 1 / k)
    return dict(zip(names, weights.tolist()))


def blend(rows: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Weighted sum per team game of ``rows``; models without a weight are left out.

    Absent models count with the mean of the present ones, so their weights
    all fall on that mean and no row has to be made up for them.
    """
    table = rows.sparkSession.createDataFrame(list(weights.items()), "model string, weight double")
    absent = F.lit(sum(weights.values())) - F.sum("weight")
    return (rows.join(table, "model").groupBy(*TEAM_GAME)
            .agg(F.count("*").alias("models"),
                 (F.sum(F.col("weight") * F.col("predicted_pts")) + absent * F.avg("predicted_pts"))
                 .alias("predicted_pts"),
                 F.first("pts").alias("pts")))

"""Ridge regression with one effect per category value, solved exactly.

One column, such as the aircraft, may have unbounded cardinality. Each row has only one of its
values, so their effects can be eliminated from the normal equations independently and are never
collected to the driver. The reduced system covers the numeric weights and the effects of the
low-cardinality columns. Spark aggregates its non-zero cells in one job, and it is then solved directly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.values import quoted, total
from skylag.models.linear import LinearModel
from skylag.operators.joins import lookup_join
from skylag.operators.measured import (
    Measured,
    checkpoint_and_measure,
    checkpoint_and_measure_by_value,
)
from skylag.operators.vocabulary import Vocabulary, index_name
from skylag.sources.tables import create_small_df

# Keeps the system non-singular when a numeric feature is constant or collinear.
_JITTER = 1e-13


@dataclass(frozen=True)
class EffectsModel:
    """A linear model plus a lookup table of ``category`` and ``effect`` for each categorical column."""

    linear: LinearModel
    effects: dict[str, Measured]

    @property
    def n_effects(self) -> int:
        return sum(table.n_rows for table in self.effects.values())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null and unseen categories have zero effect."""
        joined_df = df
        for i, (column, table) in enumerate(self.effects.items()):
            joined_df = lookup_join(
                joined_df,
                table.select(f"category AS {quoted(column)}", f"effect AS _effect_{i}"),
                [column],
            )
        effects = (
            F.coalesce(f"_effect_{i}", F.lit(0.0)) for i in range(len(self.effects))
        )
        return joined_df.select(
            *df.columns, total(self.linear.prediction(), *effects).alias("prediction")
        )


def fit_effects(
    train_df: DataFrame,
    label: str,
    features: Sequence[str],
    categorical_cols: Sequence[str],
    high_cardinality_col: str,
    penalty: float,
) -> EffectsModel:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared effects.

    Effects are fitted for string columns: the low-cardinality ``categorical_cols`` and ``high_cardinality_col``,
    which may have any number of distinct values. The intercept and the weights are not penalised.
    """
    vocabulary = Vocabulary.fit(train_df, categorical_cols)
    n_unpenalised = 1 + len(features)
    offsets = np.cumsum(
        [n_unpenalised, *map(vocabulary.size, categorical_cols)]
    ).tolist()
    encoded_df = vocabulary.encode(train_df, invalid="null")
    design_df = _build_reduced_design(
        encoded_df,
        label,
        features,
        categorical_cols,
        high_cardinality_col,
        offsets,
        penalty,
    )

    penalties = np.where(np.arange(offsets[-1]) < n_unpenalised, 0.0, penalty)
    solution = _solve_reduced_system(design_df, penalties)
    if solution is None:
        return EffectsModel(LinearModel(label, None, dict.fromkeys(features, 0.0)), {})

    linear = LinearModel(
        label,
        float(solution[0]),
        dict(zip(features, solution[1:n_unpenalised].tolist())),
    )
    effect_rows = [
        (column, index, effect)
        for column, start, end in zip(categorical_cols, offsets, offsets[1:])
        for index, effect in enumerate(solution[start:end].tolist())
    ]
    index_effects_df = create_small_df(
        train_df.sparkSession,
        effect_rows,
        "column_name string, category_index bigint, effect double",
    )
    category_effects_df = vocabulary.to_table().join(
        index_effects_df, ["column_name", "category_index"]
    )
    effects = checkpoint_and_measure_by_value(
        category_effects_df, "column_name", categorical_cols
    )

    predictions_df = EffectsModel(linear, effects).predict(
        train_df.dropna(subset=high_cardinality_col)
    )
    shrunk_mean = F.sum(F.col(label) - F.col("prediction")) / (F.count("*") + penalty)
    residual_effects_df = predictions_df.groupBy(
        F.col(high_cardinality_col).alias("category")
    ).agg(shrunk_mean.alias("effect"))
    return EffectsModel(
        linear,
        {**effects, high_cardinality_col: checkpoint_and_measure(residual_effects_df)},
    )


def _build_reduced_design(
    encoded_df: DataFrame,
    label: str,
    features: Sequence[str],
    categorical_cols: Sequence[str],
    high_cardinality_col: str,
    offsets: Sequence[int],
    penalty: float,
) -> DataFrame:
    """Build weighted sparse vectors whose outer products sum to the reduced normal equations.

    Vector indices cover the intercept, the features, the effects and the label, in that order. Each training
    row has weight 1, and the sum of the ``n`` rows sharing a high-cardinality value has weight
    ``-1 / (n + penalty)``. That sum has at most one entry per index, however many rows share the value.
    """
    entries = [
        ("0", "1"),
        *((str(i), quoted(feature)) for i, feature in enumerate(features, 1)),
    ]
    for column, start in zip(categorical_cols, offsets):
        index_col = quoted(index_name(column))
        entries.append(
            (f"{start} + coalesce({index_col}, 0)", f"{index_col} IS NOT NULL")
        )
    entries.append((str(offsets[-1]), quoted(label)))
    structs = ", ".join(
        f"named_struct('at', int({index}), 'x', double({value}))"
        for index, value in entries
    )
    vectors_df = encoded_df.selectExpr(
        f"{quoted(high_cardinality_col)} AS value", f"array({structs}) AS entries"
    )
    group_sums_df = (
        vectors_df.dropna(subset="value")
        .select("value", F.inline("entries"))
        .groupBy("value", "at")
        .agg(F.sum("x").alias("x"))
        .groupBy("value")
        .agg(
            F.collect_list(F.struct("at", "x")).alias("entries"),
            F.min_by("x", "at").alias("n"),
        )
    )
    return vectors_df.selectExpr("entries", "1D AS weight").union(
        group_sums_df.selectExpr("entries", f"-1D / (n + {penalty!r}D)")
    )


def _solve_reduced_system(
    design_df: DataFrame, penalties: np.ndarray
) -> np.ndarray | None:
    """Aggregate the upper triangle of the Gram matrix and solve it. Each task holds only the cells in its own data."""
    size = len(penalties) + 1
    pairs_df = design_df.selectExpr("*", "explode(entries) AS row").selectExpr(
        "weight", "row", "explode(entries) AS column"
    )
    products_df = pairs_df.where("row.at <= column.at").selectExpr(
        f"row.at * {size}L + column.at AS cell", "weight * row.x * column.x AS product"
    )
    cells = products_df.groupBy("cell").sum("product").toArrow()
    upper = np.bincount(cells[0].to_numpy(), cells[1].to_numpy(), size * size).reshape(
        size, size
    )
    gram = upper + np.triu(upper, 1).T
    if not gram[0, 0]:
        return None
    diagonal = np.diag(gram)[:-1]
    regularisation = penalties + np.where(
        diagonal > 0, _JITTER * diagonal, penalties == 0
    )
    return np.linalg.solve(gram[:-1, :-1] + np.diag(regularisation), gram[:-1, -1])

"""Outlier detection with an isolation forest (Liu, Ting and Zhou, 2008).

Outliers take fewer random splits to isolate than inliers. Each tree is trained on a small sample by
design, so the model size is fixed; the cost that scales with the data is scoring, which needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from math import log
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.scalar import deterministic_uniform
from scorekit.functions.sql import (
    literal,
    lookup,
    quote_identifier,
    quote_identifiers,
    vector,
)
from scorekit.models.ensemble import TreeEnsemble
from scorekit.models.imputation import IterativeImputer
from scorekit.operators.quantiles import Histogram
from scorekit.operators.reshape import melt_numbers, map_slots_to_names
from scorekit.runtime.matrices import apply_batch_udf, to_numpy
from scorekit.runtime.workspace import ScratchTable

# Fraction of rows treated as outliers.
CONTAMINATION = 0.1

_EULER_GAMMA = 0.5772156649


def expected_path_length(n_rows: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (log(n_rows - 1) + _EULER_GAMMA) - 2 * (n_rows - 1) / n_rows


@dataclass(frozen=True)
class IsolationForest:
    """Computes anomaly scores from numeric ``columns``, which must have no missing values."""

    columns: Sequence[str]
    trees: TreeEnsemble
    rows_per_tree: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        n_trees: int = 100,
        rows_per_tree: int = 100,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit the trees on executors, each on its own sample drawn from the full table by key hash."""
        n_rows = df.count()
        rows_per_tree = min(rows_per_tree, n_rows)
        max_depth = max(rows_per_tree - 1, 1).bit_length()
        if n_rows == 0:
            return cls(columns, TreeEnsemble.blank(n_trees, max_depth), 0)

        # Two-stage sampling avoids a random draw per tree for most rows. Oversampling makes it almost
        # certain that each tree gets enough candidates, from which it keeps those with the lowest draws.
        candidates_per_tree = 3 * rows_per_tree + 50
        pool_size = min(n_rows, n_trees * candidates_per_tree)
        candidates_df = (
            df.where(
                deterministic_uniform(quote_identifier(key), seed=seed, purpose="pool")
                < pool_size / n_rows
            )
            .selectExpr(
                f"{quote_identifier(key)} AS key", f"{vector(df, columns)} AS cells"
            )
            .selectExpr("*", f"explode(sequence(0, {n_trees - 1})) AS tree")
            .withColumn(
                "draw",
                deterministic_uniform("key", "tree", seed=seed, purpose="isolation"),
            )
            .where(F.col("draw") < candidates_per_tree / pool_size)
        )

        def fit_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["tree"][0].as_py()
            sample = to_numpy(candidates.sort_by("draw")["cells"])[:rows_per_tree]
            tree = _grow_tree(sample, max_depth, np.random.default_rng([seed, tree_id]))
            return pa.table({"tree": [tree_id], **tree.to_dict()})

        schema = "tree bigint, feature array<bigint>, threshold array<double>, value array<double>"
        fitted_trees = (
            candidates_df.groupBy("tree")
            .applyInArrow(fit_tree, schema)
            .toArrow()
            .sort_by("tree")
        )
        return cls(
            columns, TreeEnsemble.from_dict(fitted_trees.to_pydict()), rows_per_tree
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``mean_path`` and ``score`` columns. Scores are in [-1, 0), and lower means more anomalous."""
        total_path_length = apply_batch_udf(
            self.trees.total, "double", vector(df, self.columns)
        )
        expected_length = literal(expected_path_length(self.rows_per_tree) or 1.0)
        return df.withColumn(
            "mean_path", total_path_length / len(self.trees)
        ).selectExpr("*", f"-pow(2, -mean_path / {expected_length}) AS score")


def _grow_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> TreeEnsemble:
    tree = TreeEnsemble.blank(1, max_depth)

    def split_node(node: int, depth: int, rows: np.ndarray) -> None:
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or len(splittable_features) == 0:
            tree.set_leaf(0, node, depth + expected_path_length(len(rows)))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(low[feature], np.nextafter(high[feature], low[feature]))
        tree.set_split(0, node, feature, threshold)
        left_mask = rows[:, feature] <= threshold
        split_node(2 * node + 1, depth + 1, rows[left_mask])
        split_node(2 * node + 2, depth + 1, rows[~left_mask])

    split_node(0, 0, sample)
    return tree


def flag_low_scores(
    df: DataFrame,
    score_columns: Sequence[str],
    keep: Sequence[str],
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Unpivot to one row per non-null score and flag the outliers.

    ``anomaly`` is -1 for scores strictly below their column's ``contamination`` quantile, and 1 otherwise.
    """
    thresholds = Histogram.of(df, score_columns).quantile(contamination)
    flagged_df = (
        melt_numbers(df, score_columns, quote_identifiers(keep))
        .where("value IS NOT NULL")
        .withColumnRenamed("value", "score")
        .selectExpr("*", f"{lookup(thresholds, 'double')} AS threshold")
        .selectExpr("*", "if(score < threshold, -1, 1) AS anomaly")
    )
    return map_slots_to_names(flagged_df, score_columns, "score_name")


@dataclass(frozen=True)
class OutlierRule:
    """The fitted state needed to flag outliers in new data consistently with the training data.

    ``imputer`` fills missing values in ``columns``, ``forest`` scores the result, and rows scoring strictly
    below ``threshold`` are outliers. If ``columns`` is empty, there is no forest and no row is flagged.
    """

    columns: Sequence[str]
    imputer: IterativeImputer | None = None
    forest: IsolationForest | None = None
    threshold: float | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        contamination: float = CONTAMINATION,
        seed: int = 0,
    ) -> "OutlierRule":
        """Fit the rule, setting the threshold to the exact ``contamination`` quantile of the scores on ``df``."""
        rule = cls.without_threshold(df, key, columns, seed)
        return rule.cut_at(rule.score(df), contamination)

    @classmethod
    def without_threshold(
        cls, df: DataFrame, key: str, columns: Sequence[str], seed: int
    ) -> "OutlierRule":
        rule = cls(list(columns))
        if not columns:
            return rule
        features_df = rule._with_copies(df)
        imputer = IterativeImputer.fit(features_df, rule._copies)
        forest = IsolationForest.fit(
            imputer.transform(features_df), key, rule._copies, seed=seed
        )
        return replace(rule, imputer=imputer, forest=forest)

    def cut_at(self, scored_df: DataFrame, contamination: float) -> "OutlierRule":
        return replace(
            self,
            threshold=Histogram.of(scored_df, ["score"]).quantile(contamination)[0],
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` to each row. Imputation runs on temporary copies, leaving the input columns unchanged."""
        if not self.columns:
            return df.selectExpr("*", "CAST(NULL AS DOUBLE) AS score")
        return self.forest.transform(
            self.imputer.transform(self._with_copies(df))
        ).drop("mean_path", *self._copies)

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``threshold``, ``decision`` (their difference) and ``anomaly`` (-1 for outliers, else 1)."""
        scored_df = self.score(df).selectExpr(
            "*", f"double({literal(self.threshold)}) AS threshold"
        )
        return scored_df.selectExpr(
            "*",
            "score - threshold AS decision",
            "if(score < threshold, -1, 1) AS anomaly",
        )

    def to_dict(self) -> dict[str, Any]:
        """Serialise to a dict of plain lists and numbers that round-trips through JSON without loss."""
        if not self.columns:
            return asdict(self)
        forest = vars(self.forest) | {"trees": self.forest.trees.to_dict()}
        return vars(self) | {"imputer": asdict(self.imputer), "forest": forest}

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "OutlierRule":
        if not data["columns"]:
            return cls(**data)
        forest = IsolationForest(
            **data["forest"]
            | {"trees": TreeEnsemble.from_dict(data["forest"]["trees"])}
        )
        return cls(
            data["columns"],
            IterativeImputer(**data["imputer"]),
            forest,
            data["threshold"],
        )

    @property
    def _copies(self) -> list[str]:
        return [f"isolation_input_{i}" for i in range(len(self.columns))]

    def _with_copies(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            *(
                f"{quote_identifier(name)} AS {alias}"
                for name, alias in zip(self.columns, self._copies)
            ),
        )


def mark_outliers(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    contamination: float = CONTAMINATION,
    seed: int = 0,
) -> DataFrame:
    """Add an isolation forest ``score`` computed from ``columns``, and a ``kept`` flag.

    ``kept`` is false for the lowest-scoring ``contamination`` fraction of rows. Missing values are imputed
    for scoring only; the input columns are unchanged. If ``columns`` is empty, the score is null and every
    row is kept. Scores are added directly to the input rows, so those rows are never shuffled.
    """
    rule = OutlierRule.without_threshold(df, key, columns, seed)
    if not columns:
        return rule.score(df).selectExpr("*", "true AS kept")
    scored_df = ScratchTable(rule.score(df)).rows
    return scored_df.selectExpr(
        "*",
        f"score >= {literal(rule.cut_at(scored_df, contamination).threshold)} AS kept",
    )

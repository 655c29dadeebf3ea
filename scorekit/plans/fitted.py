"""Fitted state of the main pipeline, which can be persisted and applied to raw applicant data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from scorekit.functions.sql import quote_identifiers, vector
from scorekit.models.imputation import IterativeImputer
from scorekit.models.storage import serialize_classifier, deserialize_classifier
from scorekit.models.training import Classifier, score_with_models
from scorekit.operators.cleaning import Sentinel, map_flags
from scorekit.operators.encoding import OneHot
from scorekit.operators.rollup import Rollup
from scorekit.plans.encoding import FLAG_CODES
from scorekit.plans.features import History, add_all_features, restore_rollups
from scorekit.sources.outputs import Outputs

_PREPARATION = "preparation"
MODELS = "models"


@dataclass(frozen=True)
class FeatureSpec:
    """Transformations that derive candidate features from an application and its history."""

    sentinel: Sentinel | None
    rollups: Mapping[str, Rollup]
    encoder: OneHot

    def enrich(
        self, applicants_df: DataFrame, history: History
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return the enriched input for ``encoder`` and a mapping from added columns to exact feature names."""
        cleaned_df = (
            self.sentinel.transform(applicants_df) if self.sentinel else applicants_df
        )
        return add_all_features(
            map_flags(cleaned_df, FLAG_CODES), history, self.rollups
        )


@dataclass(frozen=True)
class FittedPreparation:
    """Fitted preprocessing state: the feature spec, each selected feature's information value, and the imputer."""

    recipe: FeatureSpec
    information_value: Mapping[str, float]
    imputer: IterativeImputer

    def complete(
        self, encoded_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the selected features, with missing feature values imputed."""
        return self.imputer.transform(
            encoded_df.select(
                *quote_identifiers([*passthrough_cols, *self.information_value])
            )
        )

    def store(self, outputs: Outputs) -> None:
        outputs.write_json(_PREPARATION, asdict(self))

    @classmethod
    def load(cls, outputs: Outputs) -> "FittedPreparation":
        serialized = outputs.read_json(_PREPARATION)
        sentinel, rollups, encoder = (
            serialized["recipe"][key] for key in ("sentinel", "rollups", "encoder")
        )
        spec = FeatureSpec(
            sentinel and Sentinel(**sentinel),
            restore_rollups(rollups),
            OneHot(**encoder),
        )
        return cls(
            spec,
            serialized["information_value"],
            IterativeImputer(**serialized["imputer"]),
        )


@dataclass(frozen=True)
class FittedPipeline:
    preparation: FittedPreparation
    models: Mapping[str, Classifier]

    @classmethod
    def load(cls, outputs: Outputs) -> "FittedPipeline":
        models = {
            name: deserialize_classifier(payload, outputs.path(name))
            for name, payload in outputs.read_json(MODELS).items()
        }
        return cls(FittedPreparation.load(outputs), models)

    def enrich(self, applicants_df: DataFrame, history: History) -> DataFrame:
        """Enrich raw applicants with the features in the feature spec and a ``history_rows`` count."""
        spec = self.preparation.recipe
        count_cols = {
            name: rollup.row_count or f"{name}_rows"
            for name, rollup in spec.rollups.items()
        }
        rollups_with_counts = {
            name: replace(rollup, row_count=count_cols[name])
            for name, rollup in spec.rollups.items()
        }
        enriched_df, _ = replace(spec, rollups=rollups_with_counts).enrich(
            applicants_df, history
        )
        return enriched_df.selectExpr(
            "*", f"{' + '.join(count_cols.values())} AS history_rows"
        )

    def score(
        self, enriched_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Score the output of :meth:`enrich` with every model, without refitting.

        Returns ``model``, ``passthrough_cols``, ``probability`` and ``predicted`` for each model and applicant.
        Preprocessing runs once for all models. ``passthrough_cols`` must not include feature columns.
        """
        imputed_df = self.preparation.complete(
            self.preparation.recipe.encoder.transform(enriched_df), passthrough_cols
        )
        assembled_df = imputed_df.selectExpr(
            *quote_identifiers(passthrough_cols),
            f"{vector(imputed_df, self.preparation.information_value)} AS features",
        )
        return score_with_models(self.models, assembled_df, passthrough_cols)


def store_models(outputs: Outputs, models: Mapping[str, Classifier]) -> None:
    """Write ``models.json``. Each forest's trees are saved in a separate directory alongside it."""
    serialized = {
        name: serialize_classifier(model, partial(outputs.create, name))
        for name, model in models.items()
    }
    outputs.write_json(MODELS, serialized)

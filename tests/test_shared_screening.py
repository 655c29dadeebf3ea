import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from scorekit.ml import preparation
from scorekit.ml.selection import cross_validate
from scorekit.operators.evidence import select_by_iv
from scorekit.operators.sampling import stratified_folds
from tests.support import make_df


def test_iv_screening_runs_once_per_fold_across_thresholds(spark, monkeypatch):
    rng = np.random.default_rng(0)
    y = np.arange(600) % 2
    calls = []
    weak, strong = (y ^ (rng.random(600) < flip_rate) for flip_rate in (0.35, 0.1))
    df = make_df(spark, id=range(600), y=y, weak=weak, strong=strong)
    monkeypatch.setattr(
        preparation,
        "select_by_iv",
        lambda *args: calls.append(args) or select_by_iv(*args),
    )
    scorer = SQLTransformer(statement="SELECT *, 0.5D AS probability FROM __THIS__")
    candidates = {
        name: Pipeline(
            stages=[
                preparation.InformationValueSelector(
                    threshold=min_iv, keyCol="id", labelCol="y"
                ),
                scorer,
            ]
        )
        for name, min_iv in {"strict": 1.5, "loose": 0.02}.items()
    }
    models = cross_validate(candidates, df, "id", "y", n_folds=2).fold_models
    assert len(calls) == 2
    strict, loose = (models[name][0].stages[0] for name in candidates)
    assert (strict["dropped"], loose["dropped"]) == (["weak"], [])
    train_df = stratified_folds(df, "id", "y", 2).where("fold != 0")
    assert strict["kept"] == select_by_iv(train_df, ["weak", "strong"], "y", 1.5)

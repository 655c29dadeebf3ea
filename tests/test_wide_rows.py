import pytest

from scorekit.plans.lending import Applications
from tests.support import session_settings

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8000"), ("20000", "20000")])
def test_jobs_set_codegen_method_limit_unless_already_configured(
    spark, tmp_path, chosen, expected
):
    for name in "application_train", "application_test":
        spark.range(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    with session_settings(spark, {METHOD_LIMIT: expected}):
        if chosen is None:
            spark.conf.unset(METHOD_LIMIT)
        Applications.load(spark, str(tmp_path))
        assert spark.conf.get(METHOD_LIMIT) == expected

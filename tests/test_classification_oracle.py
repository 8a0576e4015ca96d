"""Classification jobs against their SQL statements, on two scales and the dirty copy."""

import pytest

from logspend.plans import classification as C
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

CASES = [
    (C.line_source, C.LINE_SOURCE_SQL),
    (C.app_logs, C.APP_LOGS_SQL),
    (C.cloud_audit_logs, C.CLOUD_AUDIT_LOGS_SQL),
    (C.container_logs, C.CONTAINER_LOGS_SQL),
    (C.zap_logs, C.ZAP_LOGS_SQL),
    (C.klog_logs, C.KLOG_LOGS_SQL),
    (C.access_logs, C.ACCESS_LOGS_SQL),
    (C.line_level, C.LINE_LEVEL_SQL),
    (C.line_flags, C.LINE_FLAGS_SQL),
    (C.dup_signature, C.DUP_SIGNATURE_SQL),
    (C.query_class, C.QUERY_CLASS_SQL),
    (C.classify_lines, C.CLASSIFY_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)

"""The KPI history against marts built anew for every date; late files, reruns, restarts."""

from __future__ import annotations

import pytest

from martlet.plans import history

COLUMNS = "source_file string, client_ref long, age long, y string"
DAYS = ["2025-05-01", "2025-05-02", "2025-05-04", "2025-05-05"]


def test_contacts_without_any_date_have_no_history(spark, tmp_path):
    with pytest.raises(ValueError, match="load date"):
        history.update_kpi_history(spark.createDataFrame([("x", 1, 20, "yes")], COLUMNS), str(tmp_path))

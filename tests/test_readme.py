"""Check that the load example in the README runs unmodified."""

import re
from pathlib import Path

from tests.comparing import collect_sorted_values


def test_readme_example_loads_fact_table(spark, tmp_path):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    example, *_ = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    spark.sql(
        "SELECT id AS order_id, TIMESTAMP_NTZ '2025-06-01' AS placed_at, 'NEW' AS status, "
        "placed_at AS changed_at FROM range(2)"
    ).write.parquet(f"{tmp_path}/orders.parquet")

    namespace = {
        "spark": spark,
        "sources_folder": tmp_path,
        "warehouse_folder": tmp_path / "dw 1%",
    }
    exec(example, namespace)
    assert collect_sorted_values(namespace["loaded"], "order_id") == [0, 1]

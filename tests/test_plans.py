"""Tests for physical plan properties that affect scalability on a large cluster."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.catalogue import normalize, quality
from stockyard.operators.telemetry import dispatch, events
from stockyard.operators.telemetry.alerts import evaluate_rules
from stockyard.operators.telemetry.dashboards import evaluate_panels
from stockyard.operators.warehouse import inventory
from stockyard.plans import marts
from stockyard.plans.star_schema import SALES, StarView
from stockyard.presets.alerts import ALL_RULES, TEAM_ROUTING_POLICY
from stockyard.presets.catalogue import FEEDS
from stockyard.presets.event_names import FULL_RULES
from stockyard.presets.metrics import WEB_PANELS
from stockyard.queries import alerts, catalogue, metrics, warehouse
from stockyard.sources.feeds import select_feed_files, parse_feed_records
from stockyard.sources.tables import SCHEMAS, InputTables
from tests.support import RUN_TIME, InMemoryTables, seconds, session_settings

# The JVM does not JIT-compile methods larger than this, so they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000

BOTTLENECK_PATTERN = (
    "Cartesian|Broadcast|SinglePartition|Python|InPandas|collect_list|collect_set"
)

QUERIES = (
    warehouse.extract_validation_report,
    warehouse.unknown_code_report,
    warehouse.sales_reconciliation,
    warehouse.house_brand_share,
    warehouse.margin_at_average_cost,
    warehouse.stock_balance,
    catalogue.cross_feed_sku_conflicts,
    catalogue.catalogue_product_match,
    metrics.counter_rate,
    metrics.aggregate_by_labels,
    metrics.web_traffic_panels,
    metrics.target_availability,
    metrics.map_statsd_names,
    alerts.alert_log_context,
)

STORED_TABLE_BUILDERS = {
    **{
        name: lambda t, name=name: marts.build_mart(
            name, StarView(t, RUN_TIME), RUN_TIME
        )
        for name in marts.MARTS
    },
    "catalogue": lambda t: normalize.normalize_records(
        parse_feed_records(select_feed_files(t.read("landing_files"), FEEDS), FEEDS),
        FEEDS,
        RUN_TIME.date(),
    ),
    "exported_series": lambda t: events.export_series(
        t.read("statsd_events"), FULL_RULES, seconds(15)
    ),
    "alert_history": lambda t: evaluate_rules(
        t.read("metric_samples"), ALL_RULES, RUN_TIME
    ),
    "panels": lambda t: evaluate_panels(
        t.read("metric_samples"), WEB_PANELS, seconds(10), RUN_TIME
    ),
    "resolved_groups": lambda t: dispatch.resolved_groups(
        t.read("alert_events"), TEAM_ROUTING_POLICY
    ),
    "notification_groups": lambda t: dispatch.notification_groups(
        t.read("alert_events"), TEAM_ROUTING_POLICY
    ),
}

SKEWED_JOINS = {
    "sales facts": lambda t: StarView(t, RUN_TIME).read(SALES),
    "average cost": lambda t: inventory.compute_margin_at_average_cost(
        t.read("raw_sales"), t.read("raw_purchases")
    ),
    "client margin": STORED_TABLE_BUILDERS[marts.CLIENT_MARGIN_MART],
    "repeated SKUs": lambda t: quality.find_duplicate_sku_records(t.read("feed_rows")),
}


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_plan_scales(spark, build_df) -> None:
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        df = build_df()
        assert not re.findall(BOTTLENECK_PATTERN, explain_plan(df))
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
        )
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("query", QUERIES)
def test_query_plans_are_distributed_and_within_jit_limit(spark, data_dir, query):
    assert_plan_scales(spark, lambda: query(spark, data_dir))


@pytest.mark.parametrize("name", STORED_TABLE_BUILDERS)
def test_stored_table_plans_are_distributed_and_within_jit_limit(spark, data_dir, name):
    assert_plan_scales(
        spark, lambda: STORED_TABLE_BUILDERS[name](InputTables(spark, data_dir))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert re.search(
        r"PushedFilters: .*In\(metric",
        explain_plan(metrics.target_availability(spark, data_dir)),
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(metric,node_memory",
        explain_plan(metrics.combine_series(spark, data_dir)),
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(doc_date",
        explain_plan(warehouse.approx_brand_reach(spark, data_dir)),
    )
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            explain_plan(
                STORED_TABLE_BUILDERS[marts.WAREHOUSE_MART](
                    InputTables(spark, data_dir)
                )
            ),
        )
    )
    assert "amount" in read_schemas and not re.findall(
        "doc_id|price|product_name|technical_params", read_schemas
    )


@pytest.mark.parametrize(
    "query",
    [
        catalogue.cross_feed_sku_conflicts,
        catalogue.catalogue_product_match,
        catalogue.duplicate_sku_rows,
    ],
)
def test_sku_normalization_is_not_recomputed_in_filters(spark, data_dir, query):
    assert not re.findall("Condition : .*upper", explain_plan(query(spark, data_dir)))


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_partitions_are_split_when_broadcast_is_disabled(spark, data_dir, name):
    def add_skew(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
        mode_values = df.agg(*map(F.mode, columns)).first()
        use_hot_key = F.col(id_column) % 3 == 0
        return df.withColumns(
            {
                c: F.when(use_hot_key, value).otherwise(F.col(c))
                for c, value in zip(columns, mode_values)
            }
        )

    tables = InMemoryTables(
        {table: InputTables(spark, data_dir).read(table) for table in SCHEMAS}
    )
    tables["raw_sales"] = add_skew(
        tables["raw_sales"], "raw_id", "product_code", "doc_date"
    )
    tables["feed_rows"] = add_skew(
        tables["feed_rows"].where("length(sku) > 5"), "row_no", "source_file", "sku"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    with session_settings(spark, skew_join_conf):
        result_df = SKEWED_JOINS[name](
            InMemoryTables({table: df.repartition(8) for table, df in tables.items()})
        )
        result_df.toArrow()
    assert "skew=true" in explain_plan(result_df)


@pytest.mark.parametrize("name, passes", [("alert_history", 3), ("panels", 2)])
def test_formulas_scan_samples_once_per_input_type_and_do_not_aggregate_label_maps(
    spark, data_dir, name, passes
):
    plan = explain_plan(STORED_TABLE_BUILDERS[name](InputTables(spark, data_dir)))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == passes
    assert not re.findall(r"Functions \[\d+\]: .*labels#", plan)

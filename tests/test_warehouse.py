"""Tests for warehouse bootstrap and home-to-state mapping. All cardholder and card data is synthetic."""

from __future__ import annotations

import csv
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.awkward_data import feature, make_square_ring, write_table
from tests.support import collect_sorted_rows
from tillwatch.cli import main
from tillwatch.operators import geo
from tillwatch.sources import schemas
from tillwatch.sources.literals import create_literal_df
from tillwatch.warehouse import (
    CARDHOLDERS,
    CARDS,
    MARKETING_VIEW,
    MERCHANTS,
    ORPHAN_CARDS,
    STATE_MAP,
    MissingTablesError,
    Warehouse,
)


def write_csv(path: Path, schema: StructType, rows: list[dict]) -> None:
    with path.open("w", encoding="utf-8-sig", newline="") as stream:
        writer = csv.DictWriter(stream, sorted(schema.names))
        writer.writeheader()
        writer.writerows(rows)


@pytest.fixture
def files(tmp_path) -> Path:
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    clients = [
        {
            "id": 0,
            "current_age": 34,
            "latitude": 1,
            "longitude": 1,
            "yearly_income": "$40,000",
            "total_debt": "$10000",
        },
        {
            "id": 1,
            "address": ' 5 "Elm" $t,\nÜber ',
            "gender": "$ ",
            "latitude": 50,
            "longitude": 50,
        },
    ]
    cards = [
        {"id": 10, "client_id": 0, "card_number": "0001", "credit_limit": "$500"},
        {"id": 11, "client_id": 0},
        {"id": 12},
        {"id": 13, "client_id": 99},
    ]
    write_csv(source_dir / "cardholders.csv", schemas.CARDHOLDERS, clients)
    write_csv(source_dir / "payment_cards.csv", schemas.CARDS, cards)
    write_csv(
        source_dir / "merchants.csv", schemas.MERCHANTS, [{"id": 7, "zip": "00731.0"}]
    )
    shape = feature("AA", "Square", "Polygon", [make_square_ring(0, 4)])
    (source_dir / "state_boundaries.geojson").write_text(
        f'{{"type": "FeatureCollection",\n"features": [\n{shape}]}}'
    )
    return source_dir


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_bootstrap_loads_tables_and_is_idempotent(spark, files, warehouse):
    main(["bootstrap", warehouse.location, str(files)])
    assert collect_sorted_rows(
        warehouse.read(CARDHOLDERS), "id", "gender", "address", "yearly_income"
    ) == [
        (0, None, None, 40_000),
        (1, None, ' 5 "Elm" t,\nÜber ', None),
    ]
    assert collect_sorted_rows(warehouse.read(CARDS), "id", "card_number") == [
        (10, "0001"),
        (11, None),
        (12, None),
    ]
    assert collect_sorted_rows(warehouse.read(ORPHAN_CARDS), "id") == [(13,)]
    assert collect_sorted_rows(
        warehouse.master_data().merchants, "merchant_id", "zip"
    ) == [(7, 731)]
    assert collect_sorted_rows(warehouse.master_data().cards, "credit_limit")[0] == (
        500,
    )
    statement = f"SELECT client_id, card_id, age_group, dti_ratio, state_code FROM {MARKETING_VIEW}"
    main(
        [
            "query",
            warehouse.location,
            statement,
            "--name",
            "not_yet_published",
            "--save",
            str(files / "answer"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(files / "answer"))) == [
        (0, 10, "30s", Decimal("0.25"), "AA"),
        (0, 11, "30s", Decimal("0.25"), "AA"),
        (1, None, "60+", None, None),
    ]

    write_csv(files / "merchants.csv", schemas.MERCHANTS, [{"id": 8}, {"id": 9}])
    stale_df = create_literal_df(
        spark,
        [(1, "ZZ", "Stale")],
        "client_id bigint, state_code string, state_name string",
    )
    stale_df.write.mode("append").parquet(warehouse.path(STATE_MAP))
    report = {
        name: (action, count)
        for name, action, count in collect_sorted_rows(warehouse.bootstrap(str(files)))
    }
    assert report[MERCHANTS] == ("skipped", 1)
    assert report[STATE_MAP] == ("replaced", 1)
    assert report["view_rollup_1h"] == ("published", 0)


@pytest.mark.parametrize(
    "content", [None, "", "id,merchant_city,merchant_state,zip,mcc,mcc_full\n"]
)
def test_skips_missing_or_empty_file_without_blocking_later_load(
    files, warehouse, caplog, content
):
    if content is not None:
        (files / "late.csv").write_text(content)
    assert warehouse.load_merchants(str(files / "late.csv")) == "skipped"
    assert "missing or empty" in caplog.text
    assert collect_sorted_rows(warehouse.read(MERCHANTS)) == []
    warehouse.load_merchants(str(files / "merchants.csv"))
    assert collect_sorted_rows(warehouse.read(MERCHANTS), "id") == [(7,)]


def test_skips_cards_until_cardholders_are_loaded(files, warehouse):
    cardholders_csv = (files / "cardholders.csv").read_bytes()
    for content, expected in ((b"", ("skipped", 0)), (cardholders_csv, ("loaded", 3))):
        (files / "cardholders.csv").write_bytes(content)
        assert (CARDS, *expected) in collect_sorted_rows(
            warehouse.bootstrap(str(files))
        )


def test_reloads_table_after_incomplete_load(files, warehouse):
    Path(warehouse.path(MERCHANTS)).mkdir(parents=True)
    write_table(Path(warehouse.path(MERCHANTS)), "merchants", [(1, *[None] * 5)])
    assert warehouse.load_merchants(str(files / "merchants.csv")) == "loaded"
    assert collect_sorted_rows(warehouse.read(MERCHANTS), "id") == [(7,)]


def test_load_states_raises_on_missing_file(files, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.load_states(str(files / "absent.geojson"))


def test_publishing_views_reports_missing_tables(files, warehouse):
    warehouse.load_cardholders(str(files / "cardholders.csv"))
    with pytest.raises(MissingTablesError, match=f"lacks {CARDS}, {STATE_MAP}"):
        warehouse.publish_marketing_view()
    with pytest.raises(MissingTablesError, match="rollup_1m, rollup_1h, rollup_1d"):
        warehouse.publish_rollup_views()


@pytest.mark.parametrize("direction", [1, -1])
def test_maps_only_homes_strictly_inside_a_state(spark, direction):
    def make_polygon(*rings: list) -> list:
        return [ring[::direction] for ring in rings]

    polygon_with_holes = make_polygon(
        make_square_ring(0, 9), make_square_ring(1, 5), make_square_ring(4, 6)
    )
    island = make_polygon(make_square_ring(2, 3))
    shapes = [
        feature("BB", "Lakes", "MultiPolygon", [polygon_with_holes, island]),
        feature(
            "AA",
            "Notch",
            "Polygon",
            make_polygon([[8, 0], [16, 0], [16, 8], [12, 4], [8, 8], [8, 0]]),
        ),
    ]
    cases = {
        "inside": (0.5, 0.5, "BB"),
        "level with a hole's edge": (0.5, 1.0, "BB"),
        "in a hole": (1.5, 1.5, None),
        "in two holes": (4.5, 4.5, None),
        "on a hole's edge": (1.0, 3.0, None),
        "on an island": (2.5, 2.5, "BB"),
        "on the outline": (0.0, 2.0, None),
        "on a vertex": (0.0, 0.0, None),
        "in two states": (8.5, 1.0, "AA"),
        "on one state's edge, inside another": (8.0, 1.0, "BB"),
        "level with a vertex": (10.0, 4.0, "AA"),
        "on a slanted edge": (14.0, 6.0, None),
        "in the notch": (12.0, 6.0, None),
        "without a latitude": (0.5, None, None),
        "not a number": (float("nan"), 0.5, None),
    }
    clients = [(name, x, y) for name, (x, y, _) in cases.items()]
    mapped_df = geo.map_home_states(
        create_literal_df(
            spark, clients, "id string, longitude double, latitude double"
        ),
        geo.parse_state_shapes(
            create_literal_df(
                spark, enumerate(shapes), "feature_no bigint, feature string"
            )
        ),
    )
    expected = {name: state for name, (_, _, state) in cases.items() if state}
    assert dict(collect_sorted_rows(mapped_df, "client_id", "state_code")) == expected

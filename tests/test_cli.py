from datetime import date

import pytest
from mentionmill.plans.warehouse import Warehouse, upsert_curated_rows
from mentionmill.tables import EXCEPTIONS
from tests.support import parse_utc, feed, make_df, rows


def test_upsert_curated_rows_preserves_load_time_and_validates_input(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    upsert_curated_rows(
        warehouse,
        EXCEPTIONS,
        make_df(spark, EXCEPTIONS, [("Photo",), ("Advert", None, "ORG")]),
    )
    original_photo_rows = rows(
        warehouse.read(EXCEPTIONS).filter("entity_name = 'Photo'")
    )

    upsert_curated_rows(
        warehouse,
        EXCEPTIONS,
        make_df(spark, EXCEPTIONS, [("Photo",), ("Advert", None, "LOC")]),
    )
    assert dict(rows(warehouse.read(EXCEPTIONS).drop("load_time"))) == {
        "Photo": None,
        "Advert": "LOC",
    }
    for invalid_rows in (
        [("x" * 51,)],
        [(None,)],
        [("Twice", None, "LOC"), ("Twice", None, "ORG")],
    ):
        with pytest.raises(ValueError):
            upsert_curated_rows(
                warehouse, EXCEPTIONS, make_df(spark, EXCEPTIONS, invalid_rows)
            )
    upsert_curated_rows(
        warehouse, EXCEPTIONS, make_df(spark, EXCEPTIONS, [("Photo",)]), replace=True
    )
    assert rows(warehouse.read(EXCEPTIONS)) == original_photo_rows

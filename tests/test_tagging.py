import pytest
from mentionmill.queries.tagging import tag_plugin
from mentionmill.tables import GAZETTEER
from tests.support import rows, write_export


def make_texts_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "text_id bigint, text string")


def test_plugin_deduplicates_names_per_text(spark, tmp_path):
    export = write_export(
        tmp_path,
        labeled_texts=[
            (1, " Rome, Rome\n", False, []),
            (2, " \n", False, []),
            (3, "none", True, []),
        ],
    )
    assert rows(tag_plugin(spark, export)) == [(1, "Rome", "LOC")]

"""Named entity tagging of exported texts using the gazetteer, a plugin tagger, or models trained on the labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.models import (
    entity_types,
    labels,
    learned_tagger,
    normal_forms,
    span_finder,
)
from mentionmill.operators import feeds, tagging
from mentionmill.operators.tagging import TextTagger, capitalised_names
from mentionmill.plans import staging
from mentionmill.session import run_concurrently
from mentionmill.sources.export import Export
from mentionmill.sources.landing import TrialLanding, list_files
from mentionmill.sources.scratch import materialize, new_scratch_path
from mentionmill.sources.store import Store
from mentionmill.tables import FEED_FILES, GAZETTEER, LABELED_TEXTS, TRACED_STAGE


def _load_train_test_split(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    labeled_df = Export(spark, sf_dir).read(LABELED_TEXTS)
    return labeled_df.filter("NOT is_test"), labeled_df.filter("is_test")


GAZETTEER_MATCHES_SQL = r"""
WITH texts AS (
    SELECT text_id, [upper(word) FOR word IN regexp_extract_all(news_text, '[\pL\pN-]+')] AS words FROM labeled_texts
), forms AS (
    SELECT [upper(word) FOR word IN regexp_extract_all(surface_form, '[\pL\pN-]+')] AS form, entity_nm, entity_type
    FROM gazetteer WHERE entity_nm IS NOT NULL AND entity_type IS NOT NULL
), matches AS (
    SELECT DISTINCT text_id, head, head + len(form) - 1 AS tail, entity_nm, entity_type
    FROM (SELECT *, generate_subscripts(words, 1) AS head FROM texts) JOIN forms ON form[1] = words[head]
    WHERE words[head:head + len(form) - 1] = form
)
SELECT text_id, entity_nm, entity_type, count(*) AS match_count
FROM matches narrow
WHERE NOT EXISTS (
    FROM matches wide
    WHERE wide.text_id = narrow.text_id AND wide.head <= narrow.head AND wide.tail >= narrow.tail
      AND wide.tail - wide.head > narrow.tail - narrow.head
)
GROUP BY ALL
"""


def tag_gazetteer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entities matched by the gazetteer in each text."""
    export = Export(spark, sf_dir)
    return tagging.match_gazetteer(
        labels.plain_texts(export.read(LABELED_TEXTS)), export.read(GAZETTEER)
    )


GAZETTEER_SCORES_SQL = f"""
WITH labeled AS (
    SELECT DISTINCT text_id, upper(span.entity_nm) AS name, span.entity_type, 1 AS is_labeled
    FROM (SELECT text_id, unnest(spans) AS span FROM labeled_texts)
    WHERE span.entity_nm IS NOT NULL AND span.entity_type IS NOT NULL
), found AS (
    SELECT DISTINCT text_id, upper(entity_nm) AS name, entity_type, 1 AS is_found FROM ({GAZETTEER_MATCHES_SQL})
)
SELECT entity_type, count(is_labeled) AS labeled_count, count(is_found) AS found_count,
       count(is_labeled + is_found) AS correct_count, correct_count / nullif(found_count, 0) AS precision_score,
       correct_count / nullif(labeled_count, 0) AS recall_score,
       2 * correct_count / (found_count + labeled_count) AS f1_score
FROM labeled FULL JOIN found USING (text_id, name, entity_type)
GROUP BY 1
"""


def tagger_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the gazetteer's precision, recall and F1 against the labels, per entity type."""
    return labels.score_names(
        Export(spark, sf_dir).read(LABELED_TEXTS), tag_gazetteer(spark, sf_dir)
    )


UNLISTED_FORMS_SQL = r"""
WITH written AS (
    SELECT text_id, news_text[span.start_pos + 1:span.end_pos] AS form, span.entity_nm, span.entity_type
    FROM (SELECT *, unnest(spans) AS span FROM labeled_texts)
    UNION ALL SELECT NULL, * FROM gazetteer
), entries AS (
    SELECT upper(array_to_string(regexp_extract_all(form, '[\pL\pN-]+'), ' ')) AS surface_form,
           upper(entity_nm) AS entity_nm, entity_type, text_id
    FROM written WHERE entity_nm IS NOT NULL AND entity_type IS NOT NULL
)
SELECT * EXCLUDE text_id, count(DISTINCT text_id) AS text_count
FROM entries WHERE surface_form != '' GROUP BY ALL HAVING count(text_id) = count(*)
"""


def gazetteer_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return labeled surface forms missing from the gazetteer, with the number of texts that use each."""
    export = Export(spark, sf_dir)
    return labels.find_missing_surface_forms(
        export.read(LABELED_TEXTS), export.read(GAZETTEER)
    )


def tag_plugin(
    spark: SparkSession,
    sf_dir: str,
    tagger_factory: Callable[[], TextTagger] = lambda: capitalised_names,
) -> DataFrame:
    """Tag each text with a plugin tagger. The default tagger matches sequences of capitalised words."""
    texts_df = labels.plain_texts(Export(spark, sf_dir).read(LABELED_TEXTS))
    return staging.tag_texts(
        Store(spark, new_scratch_path(spark, "quarantine")),
        texts_df,
        tagging.plugin_tagger(tagger_factory),
    )


def tagger_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the span detection model and return its predicted spans for the test set."""
    (train_df, test_df), model_path = _load_train_test_split(
        spark, sf_dir
    ), new_scratch_path(spark, "span-model")
    span_finder.train(train_df, model_path)
    predictions_df = materialize(
        span_finder.find_spans(labels.plain_texts(test_df), model_path).drop("surface")
    )
    labels.save_and_log_scores(span_finder.score(test_df, predictions_df), model_path)
    return predictions_df


def entity_type_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the entity type classifier and return its prediction for each test span."""
    (train_df, test_df), model_path = _load_train_test_split(
        spark, sf_dir
    ), new_scratch_path(spark, "type-model")
    entity_types.train(labels.labeled_spans(train_df), model_path)
    predictions_df = entity_types.predict(labels.labeled_spans(test_df), model_path)
    labels.save_and_log_scores(entity_types.score(predictions_df), model_path)
    return predictions_df.select(
        "text_id", "span_no", "surface", "predicted_type", "confidence"
    )


def name_normal_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the name normalisation model and return the predicted normal form of each test span."""
    (train_df, test_df), model_path = _load_train_test_split(
        spark, sf_dir
    ), new_scratch_path(spark, "normal-form-model")
    normal_forms.train(labels.labeled_spans(train_df), model_path)
    normalised_df = normal_forms.normalise(labels.labeled_spans(test_df), model_path)
    labels.save_and_log_scores(normal_forms.score(normalised_df), model_path)
    return normalised_df.select("text_id", "span_no", "surface", "normal_form")


def tagger_feeds_to_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the feeds with a trained tagger, log its agreement with the gazetteer, and return the staged rows."""
    export = Export(spark, sf_dir)
    model_path = new_scratch_path(spark, "tagger-model")
    files_df = feeds.to_binary_files(export.read(FEED_FILES))
    store = Store(spark, new_scratch_path(spark, "stage"))
    mention_columns = [
        "file_name",
        "item_no",
        F.upper("entity_nm").alias("entity_name"),
        "entity_type",
    ]

    def tag_with_model() -> DataFrame:
        learned_tagger.train(_load_train_test_split(spark, sf_dir)[0], model_path)
        landing_url = TrialLanding.holding(export.read(FEED_FILES)).url
        staging.stage_files(
            store,
            list_files(spark, landing_url),
            landing_url,
            learned_tagger.load_tagger(model_path),
        )
        return store.read(TRACED_STAGE)

    def tag_with_gazetteer() -> DataFrame:
        items_df = feeds.filter_valid_items(materialize(feeds.parse_feeds(files_df)))
        return tagging.tag_items(
            items_df, tagging.gazetteer_tagger(export.read(GAZETTEER))
        ).names

    staged_df, baseline_df = run_concurrently(spark, tag_with_model, tag_with_gazetteer)
    labels.save_and_log_scores(
        labels.precision_recall_f1(
            baseline_df.select(*mention_columns), staged_df.select(*mention_columns)
        ),
        model_path,
    )
    return staged_df.select(*mention_columns, "news_datetime", "news_src", "news_uid")

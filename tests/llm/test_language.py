import pytest

from tests.llm.corpora import (
    clutter_is_intact,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from topupflow.llm.language import identify_languages, train_dictionaries
from topupflow.operators.reuse import create_local_dataframe

TRAINING_SAMPLES = [
    (generate_text(seed, 60, language), language)
    for language in ("north", "south")
    for seed in range(60)
]


def create_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(create_labelled_df(spark, TRAINING_SAMPLES))


def predict_languages(spark, dictionaries, *texts):
    predictions_df = identify_languages(
        create_documents_df(spark, enumerate(texts)), dictionaries
    )
    return [(row.lang_pred, row.rejected) for row in sorted(predictions_df.collect())]


def test_identifies_unseen_texts_regardless_of_formatting(spark, dictionaries):
    texts = (
        generate_text("a", 8),
        generate_text("b", 8, "south"),
        generate_text("c", 40, "south").upper().replace(" ", "!! | "),
    )
    assert predict_languages(spark, dictionaries, *texts) == [
        ("north", False),
        ("south", False),
        ("south", False),
    ]


def test_long_text_is_scored_in_full(spark, dictionaries):
    text = f"{generate_text('head', 5_000)} {generate_text('body', 100_000, 'south')}"
    assert predict_languages(spark, dictionaries, text) == [("south", False)]


def test_rejects_unknown_language(spark, dictionaries):
    assert predict_languages(spark, dictionaries, generate_text("d", 200, "east"))[0][1]


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    assert predict_languages(
        spark,
        {"b": dictionaries["north"], "a": dictionaries["north"]},
        generate_text("e", 50),
    ) == [("a", True)]


def test_single_language_is_scored_against_no_dictionary_baseline(spark, dictionaries):
    predictions = predict_languages(
        spark,
        {"north": dictionaries["north"]},
        generate_text("f", 50),
        generate_text("g", 50, "east"),
    )
    assert predictions == [("north", False), ("north", True)]


def test_handles_edge_case_rows(spark, dictionaries):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301😀"),
        (None, generate_text("h", 20)),
        (None, generate_text("h", 20)),
    ]
    predictions = identify_languages(
        add_conflicting_columns(create_documents_df(spark, rows), "score", "LANG_PRED"),
        dictionaries,
    ).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0.0, True)
    ] * 3
    assert (
        predictions[3] == predictions[4]
        and predictions[3].lang_pred == "north"
        and 0 < predictions[3].score < 1
    )
    assert all(map(clutter_is_intact, predictions))


def test_training_ignores_duplicates_row_order_and_invalid_rows(spark, dictionaries):
    noise = [
        (None, "north"),
        ("123", "digits"),
        ("unlabelled", None),
        ("unknown", "und"),
        *[TRAINING_SAMPLES[0]] * 500,
    ]
    assert (
        train_dictionaries(
            add_conflicting_columns(
                create_labelled_df(spark, noise + TRAINING_SAMPLES[::-1]),
                "draw",
                "share",
            )
        )
        == dictionaries
    )


def test_training_enforces_sample_and_language_limits(spark):
    small_dictionaries = train_dictionaries(
        create_labelled_df(spark, TRAINING_SAMPLES), sample_rows=10, excerpt_chars=50
    )
    assert small_dictionaries.keys() == {"north", "south"} and all(
        400 < len(content) <= 511 for content in small_dictionaries.values()
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_dictionaries(create_labelled_df(spark, TRAINING_SAMPLES), max_languages=1)


def test_handles_empty_inputs(spark, dictionaries):
    assert train_dictionaries(create_labelled_df(spark, [])) == {}
    assert predict_languages(spark, {}, "some words") == [("und", True)]
    assert predict_languages(spark, dictionaries) == []

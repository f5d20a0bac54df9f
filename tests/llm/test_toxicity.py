"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import random
from itertools import product
from statistics import mean

from tests.llm.corpus import documents, random_text, read_table_rows
from tunemart.llm.queries import toxicity_scores
from tunemart.llm.term_matcher import TermMatcher, allowed_edits
from tunemart.llm.toxic_lexicon import Lexicon
from tunemart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id bigint, label int"
CURATED_MODEL = ToxicityModel(
    Lexicon.of_terms(["idiot", "nincompoop", "dolt", "blockhead*"])
)


def distance(source, target):
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (source_char != target_char),
                )
            )
    return costs[-1]


def collect_scores(spark, model, *texts):
    return [
        row.score
        for row in score_toxicity(
            documents(spark, [(None, text) for text in texts]), model
        ).collect()
    ]


def test_matcher_finds_minimum_edit_distance_for_each_word():
    terms = ["abc", "abcab", "abcba", "bbcab", "cabcabcab", "cabcabca"]
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("abc", repeat=length)
    ]
    text = " ".join(words)
    edits_by_word = {
        text[start:end]: match.edits
        for start, end, match in TermMatcher(terms).find(text)
    }
    for word in words:
        distances = ((distance(word, term), term) for term in terms)
        assert edits_by_word.get(word) == min(
            (n for n, term in distances if n <= allowed_edits(term)), default=None
        )


def test_stem_matches_closest_word_prefix():
    stems = ["abcab*", "bbcabc*", "ccc*"]
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("abc", repeat=length)
    ]
    text = " ".join(words)
    edits_by_word = {
        text[start:end]: match.edits
        for start, end, match in TermMatcher(stems).find(text)
    }
    for word in words:
        distances = (
            (distance(word[: end + 1], stem[:-1]), stem)
            for stem in stems
            for end in range(len(word))
        )
        assert edits_by_word.get(word) == min(
            (n for n, stem in distances if n <= allowed_edits(stem)), default=None
        )


def test_matches_typos_in_first_letters_short_terms_and_stems():
    term_by_typo = {
        "klown": "clown",
        "ydiot": "idiot",
        "tupid": "stupid",
        "xidiot": "idiot",
        "skum": "scum",
    }
    term_by_typo |= {"blokheaded": "blockhead*", "plockheads": "blockhead*"}
    matches = TermMatcher(sorted(set(term_by_typo.values()))).find(
        " ".join(term_by_typo)
    )
    assert [match for *_, match in matches] == [
        (term, 1) for term in term_by_typo.values()
    ]


def test_detects_misspellings_leetspeak_and_suffixes(spark):
    toxic_texts = [
        "what an IDIOT!",
        "such an idiiot",
        "1d10t",
        "a nincumpop",
        "blockheadedness",
        f"{'fine ' * 200_000}dolt",
    ]
    assert (
        min(
            collect_scores(
                spark, CURATED_MODEL, *toxic_texts, "an adiot", "blokheadedness"
            )
        )
        >= 0.7
    )
    assert (
        collect_scores(
            spark, CURATED_MODEL, "a doll", "an adiet", "doltish", "", None, None
        )
        == [0.0] * 6
    )
    assert collect_scores(spark, CURATED_MODEL) == []


def test_context_distinguishes_mentions_from_abuse(spark):
    mentions = [
        'he typed "an idiot" there',
        "« idiot »",
        "she called me an idiot",
        "you are not an idiot",
        "> idiot",
    ]
    assert (
        0 < min(scores := collect_scores(spark, CURATED_MODEL, *mentions))
        and max(scores) < 0.7
    )
    plain, between_quotes, targeted = collect_scores(
        spark, CURATED_MODEL, "an idiot", '"a" idiot "b"', "you utter idiot"
    )
    assert plain == between_quotes < targeted


def test_learned_lexicon_flags_terms_and_stems_but_not_similar_benign_words(spark):
    rng = random.Random(5)

    def make_text(doc_id):
        insult = (
            "wazzock"
            if doc_id % 20 == 0
            else f"zzq{random_text(doc_id, 1)} zzq{random_text(-doc_id - 1, 1)}"
        )
        return f"{random_text(doc_id + 1000, 30)} {insult if doc_id % 10 == 0 else rng.choice(['wazzocks', ''])}"

    train_df = documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(600)]
        + [(600, None), (None, "x")],
    )
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(600)] + [
        (600, 0),
        (0, 1),
        (1, None),
        (999, 1),
    ]
    model = train_toxicity_model(train_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    texts = ["Wazzock", "zzqnew", "wazock", "wazzocks", random_text(7, 500)]
    term_score, stem_score, typo_score, benign_variant_score, clean_score = (
        collect_scores(spark, model, *texts)
    )
    assert (
        min(term_score, stem_score) > typo_score >= 0.7
        and benign_variant_score == clean_score == 0
    )
    assert collect_scores(
        spark,
        train_toxicity_model(train_df, spark.createDataFrame([], LABELS_SCHEMA)),
        "wazzock",
    ) == [0.0]


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = {
        row.doc_id: row.predicted
        for row in toxicity_scores(spark, data_dir).collect()
        if row.held_out
    }
    labels = [
        row
        for row in read_table_rows(data_dir, "labels", "doc_id", "toxic", "quality")
        if row[0] in predictions
    ]

    def compute_flag_rate(toxic_label, quality_labels):
        return mean(
            predictions[doc_id]
            for doc_id, label, quality in labels
            if label == toxic_label and quality in quality_labels
        )

    # Some junk documents inherit the toxic label of their source text but contain none of its words.
    assert compute_flag_rate(1, [1]) >= 0.95 and compute_flag_rate(1, [0, 1]) >= 0.9
    assert compute_flag_rate(0, [0, 1]) <= 0.01

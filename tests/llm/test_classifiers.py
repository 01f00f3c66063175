"""Test the language, toxicity and quality classifiers on synthetic texts with rule-based labels."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, random_words
from tests.rows import create_df
from tilestats.llm import language, quality, toxicity


def run_classifier(spark, predict_fn, model, texts, **kwargs):
    return sorted(
        predict_fn(
            create_documents_df(spark, list(enumerate(texts))), model, **kwargs
        ).collect()
    )


def count_greedy_phrases(text, corpus):
    start = count = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in corpus:
            end += 1
        start, count = end, count + 1
    return count


def make_phrasebook(lang, corpus):
    return language.LanguageProfile(
        lang, len(corpus), language.build_suffix_automaton(corpus.encode())
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("ab ", min_size=1, max_size=60),
    st.text("abc", min_size=1, max_size=200),
    st.integers(1, 40),
)
def test_count_phrases_uses_greedy_longest_match(corpus, snippet, num_repeats):
    texts = [snippet * num_repeats, "a" * 37 * num_repeats]
    counts = language.count_phrases(
        pa.array([None, *map(str.upper, texts), "1?"]), [make_phrasebook("xx", corpus)]
    )
    assert counts.ravel().tolist() == [
        0,
        *(count_greedy_phrases(f"{text} ", corpus) for text in texts),
        0,
    ]


def test_predicted_language_and_score_match_full_text_parse(spark):
    rng = random.Random(43)
    north, south = (
        "".join(rng.choices(syllables, k=2000))
        for syllables in (["ka", "ri", "to "], ["ka", "ri ", "ot"])
    )
    corpora = {"north": north, "south": south + "k" * 700}
    texts = [
        north[7:3000],
        south[:900] + north[:800],
        "k" * 5000,
        "kari" * 600,
        "ka",
        north[::-1],
        "kaot",
    ]
    model = [make_phrasebook(*item) for item in corpora.items()]
    counts = np.array(
        [
            [
                count_greedy_phrases(f"{text.strip()} ", corpus)
                for corpus in corpora.values()
            ]
            for text in texts
        ]
    )
    assert (
        language.count_phrases(pa.array(texts), model).tolist() == counts.tolist()
        and counts[0, 0] <= 2
    )

    costs = np.log2([len(corpus) + 2**16 for corpus in corpora.values()])
    for row, bits in zip(
        run_classifier(spark, language.identify_languages, model, texts),
        counts * costs,
        strict=True,
    ):
        expected_score = 1 / sum(
            2 ** ((min(bits) - lang_bits) / costs.mean()) for lang_bits in bits
        )
        assert (row.lang_pred, row.score) == (
            list(corpora)[bits.argmin()],
            pytest.approx(expected_score),
        )


def test_identifies_language_from_full_text(spark):
    rng = random.Random(16)
    syllables = {
        "north": ["ka", "ri", "to", "ne"],
        "south": ["ak", "ir", "ot", "en"],
        "east": ["ка", "ри", "то"],
    }

    def generate_text(lang, num_words):
        return " ".join(
            "".join(rng.choices(syllables[lang], k=3)) for _ in range(num_words)
        )

    rows = [
        (generate_text(lang, 50), lang)
        for lang, count in zip(syllables, (200, 5, 20))
        for _ in range(count)
    ]
    rows += [(generate_text("south", 500), None), (None, "north"), ("123", "digits")]
    model = language.fit_languages(create_df(spark, rows, "text STRING, lang STRING"))
    assert [profile.lang for profile in model] == ["east", "north", "south"]

    long_text = generate_text("north", 5000) + generate_text("south", 400_000)
    texts = [
        *(generate_text(lang, 8).upper() for lang in syllables),
        long_text,
        None,
        "",
        "12 …",
    ]
    result = run_classifier(spark, language.identify_languages, model, texts)
    assert [row.lang_pred for row in result] == [
        *syllables,
        "south",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score) for row in result] == [1, 1, 1, 1, 0, 0, 0]
    duplicate_profiles = [model[1], model[1]._replace(lang="twin")]
    assert run_classifier(
        spark, language.identify_languages, duplicate_profiles, texts[:1]
    )[0][2:] == ("north", 0.5)


def test_counterfactual_pairing_prevents_false_positives_on_identity_terms(spark):
    # Synthetic sentences with an invented insult. One identity term appears almost exclusively in toxic examples.
    rng, rows = random.Random(17), []
    for _ in range(150):
        insult = rng.choice(["grobnik", random_words(rng, 1, 10**6)])
        rows.append(
            (f"{random_words(rng, 6, 60)} the muslim neighbour is a {insult}", 1)
        )
        rows.append((f"{random_words(rng, 6, 60)} you GROBNIK", 1))
        for group in ("christian", "new", "old"):
            rows.append(
                (
                    f"{random_words(rng, 6, 60)} the {group} neighbour is a friend of you",
                    0,
                )
            )
    docs = create_df(
        spark, [*rows, ("grobnik", None), (None, 0)], "text STRING, toxic INT"
    )
    long_text = random_words(rng, 600_000, 60) + " grobniks and grobnik"
    texts = ["I am a Muslim", "I am a Christian", "a “grobnik” hindu", long_text, None]

    baseline_model, paired_model = (
        toxicity.fit_toxicity(docs, fairness=weight) for weight in (0, 1)
    )
    biased, fair = (
        run_classifier(spark, toxicity.score_toxicity, model, texts)
        for model in (baseline_model, paired_model)
    )
    assert [row.predicted for row in biased] == [1, 0, 1, 1, 0]
    assert [row.predicted for row in fair] == [0, 0, 1, 1, 0]
    assert fair[0].score == pytest.approx(fair[1].score, abs=0.02)


def test_term_counts_accumulate_within_but_not_across_passages_or_texts(spark):
    # "zorp" is an invented insult.
    docs = create_df(
        spark,
        [(f"{'zorp' * (i % 2)} w{i}", i % 2) for i in range(20)],
        "text STRING, toxic INT",
    )
    model = toxicity.fit_toxicity(docs)
    window = toxicity.PASSAGE_WORDS

    def build_text(*gaps):
        return "zorp" + "".join(" fine" * (gap - 1) + " zorp" for gap in gaps)

    cases = [
        (build_text(), 1),
        (build_text(), 1),
        (build_text(window), 1),
        (build_text(window - 1), 2),
        ("", 0),
    ]
    cases += [
        (build_text(*[window] * 50), 1),
        (build_text(window, 1, 1, window, 1), 3),
        (build_text(*[1] * 999), window),
    ]
    texts, counts = zip(*cases)
    scored = toxicity.score_toxicity(
        create_df(spark, zip(texts), "text STRING").coalesce(1), model
    ).collect()
    logits = model.bias + model.weights.item() * 4 * np.array(counts) / (
        np.array(counts) + 3
    )
    assert [row.score for row in scored] == pytest.approx(1 / (1 + np.exp(-logits)))


def test_identity_swaps_stay_within_category_and_match_whole_words():
    texts = pa.array(["A red ant. Fred is bored! The sky blue cat?", "nothing"])
    pairs = set(
        zip(
            *toxicity.swap_identities(
                texts, [("red", "Sky Blue"), ("cat", "dog"), ("ant",)]
            )
        )
    )
    assert pairs == {
        ("a red ant", "a Sky Blue ant"),
        (" the sky blue cat", " the red dog"),
    }


def test_learns_ordinal_grades_from_noise_ratio(spark):
    rng = random.Random(18)
    noise_ratios = {1: 0.75, 2: 0.5, 4: 0.25, 5: 0}

    def generate_text(grade, num_words=200):
        return " ".join(
            "###" if rng.random() < noise_ratios[grade] else random_words(rng, 1)
            for _ in range(num_words)
        )

    grades = [grade for grade, _ in product(noise_ratios, range(60))]
    labels = create_df(
        spark,
        [*enumerate(grades), (0, None), (None, 5), (999, 3)],
        "doc_id BIGINT, stars INT",
    )
    model = quality.fit_quality(
        create_documents_df(spark, list(enumerate(map(generate_text, grades)))),
        labels,
        "stars",
    )
    assert list(model.grades) == list(noise_ratios) and list(
        model.thresholds
    ) == sorted(set(model.thresholds))

    texts = [
        *(generate_text(grade, 250) for grade in noise_ratios),
        generate_text(5, 2000) + " " + generate_text(1, 600_000),
    ]
    result = run_classifier(spark, quality.grade_documents, model, texts, min_grade=3)
    assert [row.expected_grade for row in result] == pytest.approx(
        [*noise_ratios, 1], abs=0.5
    )
    assert [round(row.score) for row in result] == [0, 0, 1, 1, 0]
    assert [
        row.doc_id
        for row in run_classifier(
            spark, quality.select_documents, model, texts, min_grade=5
        )
    ] == [3]


@pytest.mark.parametrize(
    ("label", "toxic", "grade", "kept"),
    [(None, 0, None, 1), (0, 0, 0, 0), (1, 1, 1, 1)],
)
def test_single_class_or_unlabeled_data_gives_constant_predictions(
    spark, label, toxic, grade, kept
):
    docs = create_df(
        spark, [("some text", label, label)], "text STRING, toxic INT, quality INT"
    )
    model = quality.fit_quality(docs)
    assert (
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs)).first().score
        == toxic
    )
    assert quality.grade_documents(docs, model).first().expected_grade == grade
    assert quality.select_documents(docs, model).count() == kept


def capture_objective(monkeypatch, module, sample, *args):
    """Return the objective that ``module`` passes to ``minimise`` for ``sample``, and a random evaluation point."""
    captured_args = []
    monkeypatch.setattr(
        module,
        "minimise",
        lambda *call_args, **_: captured_args.extend(call_args) or call_args[1],
    )
    module._fit(sample, *args)
    return captured_args[0], np.random.default_rng(44).uniform(
        0.05, 0.5, len(captured_args[1])
    )


def to_dense_matrix(features, columns):
    matrix = np.zeros((features.height, len(columns)))
    np.add.at(
        matrix,
        (features.rows, np.searchsorted(columns, features.columns)),
        features.values,
    )
    return matrix


def assert_objective_matches(objective, reference_loss, point, indices):
    value, gradient = objective(point)
    assert value == pytest.approx(reference_loss(point))
    for i in indices:
        step = 1e-5 * (np.arange(len(point)) == i)
        assert gradient[i] == pytest.approx(
            (reference_loss(point + step) - reference_loss(point - step)) / 2e-5,
            abs=1e-6,
        )


def test_ordinal_loss_and_gradient_match_dense_reference(monkeypatch):
    rng = random.Random(45)
    texts = pa.array([random_words(rng, n, 9) for n in range(12)])
    grades = np.arange(12) % 4
    sample_weights = np.arange(1.0, 13)
    sample = pa.table({"text": texts, "label": grades, "weight": sample_weights})
    objective, point = capture_objective(monkeypatch, quality, sample, 0.02)
    features = quality._features(texts)
    feature_ids = np.unique(features.columns)

    def reference_loss(params):
        weights = params[:-3]
        thresholds = np.cumsum(params[-3:])
        cdf = 1 / (
            1
            + np.exp(
                (to_dense_matrix(features, feature_ids) @ weights[feature_ids])[:, None]
                - thresholds
            )
        )
        label_probs = np.diff(cdf, axis=1, prepend=0, append=1)[np.arange(12), grades]
        return (
            np.average(-np.log(label_probs), weights=sample_weights)
            + 0.02 / 12 * (weights**2).sum() / 2
        )

    assert_objective_matches(
        objective,
        reference_loss,
        point,
        [*feature_ids[::3], *range(len(point) - 3, len(point))],
    )


def test_paired_loss_and_gradient_match_dense_reference(monkeypatch):
    # Synthetic sentences with an invented insult and fictional identity groups.
    texts = pa.array(
        [
            "the elf is a grobnik",
            "elf grobnik. go",
            "an elf",
            "the dwarf is kind",
            "a kind day",
            "go on",
        ]
    )
    labels = np.array([1, 1, 1, 0, 0, 0])
    sample_weights = np.arange(1.0, 7)
    terms = [("elf", "dwarf")]
    sample = pa.table({"text": texts, "label": labels, "weight": sample_weights})
    objective, point = capture_objective(
        monkeypatch, toxicity, sample, terms, 2.0, toxicity.ElasticNetPenalty(0.5, 0.3)
    )
    vocab, ratio = toxicity._select_toxic_features(texts, labels > 0)
    batches = [texts, *map(pa.array, toxicity.swap_identities(texts, terms))]
    features, original, swapped = (
        to_dense_matrix(toxicity._features(batch, vocab), np.arange(len(vocab)))
        for batch in batches
    )
    assert (original != swapped).any()

    def reference_loss(params):
        coefs = params[:-1]
        weights = coefs * ratio**2 / 3
        scores = 1 / (1 + np.exp(-features @ weights - params[-1]))
        log_loss = np.average(
            -np.log(np.where(labels, scores, 1 - scores)), weights=sample_weights
        )
        return (
            log_loss
            + 2 * np.mean(((original - swapped) @ weights) ** 2)
            + 0.5 / 6 * (0.3 * coefs + coefs**2 / 2).sum()
        )

    assert_objective_matches(objective, reference_loss, point, range(len(point)))

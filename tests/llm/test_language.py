"""Language labels against enumeration of all paths, and on texts that are hard to cut into words."""

import itertools

import numpy as np

from tripstar.llm.language_id import TEXT_AT_ONCE, identify, posteriors, train, train_on, windowed_posteriors


def test_posteriors_match_summing_over_all_label_paths():
    rng = np.random.default_rng(4)
    scores, change, first = rng.random((11, 3)), rng.random((3, 3)), np.array([0, 5, 5, 6, 11])
    for a, b in zip(first[:-1], first[1:]):
        chance = np.zeros((b - a, 3))
        for path in itertools.product(range(3), repeat=b - a):
            weight = np.prod([scores[a + i, k] for i, k in enumerate(path)]) * np.prod([change[j, k] for j, k in itertools.pairwise(path)])
            for i, k in enumerate(path):
                chance[i, k] += weight
        if b > a:
            np.testing.assert_allclose(posteriors(scores, first, change)[a:b], chance / chance.sum(axis=1, keepdims=True))


def test_windows_change_no_label_of_a_long_text():
    rng = np.random.default_rng(5)
    scores, change, first = rng.random((3000, 4)) ** 6 + 1e-9, np.exp(2 * np.eye(4)), np.array([0, 1, 1, 900, 3000])
    np.testing.assert_allclose(windowed_posteriors(scores, first, change), posteriors(scores, first, change), atol=1e-6)


def test_texts_without_spaces_short_texts_and_very_long_ones(spark):
    # Made-up sentences: the first two languages differ only in the middle of long runs of letters.
    start, end = "中国人民" * 4, "大学生活" * 4
    texts = [(i, start + "东西南北" * (6 + i % 3) + end, "a") for i in range(40)] + [(i, start + "春夏秋冬" * (6 + i % 3) + end, "b") for i in range(40, 80)]
    texts += [(i, f"hej då {'vännen' if i % 2 else 'då'}", "rare") for i in range(80, 90)]
    tagger = train_on(spark.createDataFrame(texts, "doc_id long, text string, lang string"), rows=30)
    assert tagger.languages == ["a", "b", "rare"]
    asked = [(1, start + "东西南北" * 7 + end), (2, start + "春夏秋冬" * 7 + end), (3, "då"), (4, "hej då " * (TEXT_AT_ONCE // 5)), (5, "123 ?"), (6, None), (6, "då då")]
    found = identify(spark.createDataFrame(asked, "doc_id long, text string"), tagger).collect()
    assert sorted((r["doc_id"], r["lang"]) for r in found) == [(1, "a"), (2, "b"), (3, "rare"), (4, "rare"), (5, "und"), (6, "rare"), (6, "und")]
    assert {r["doc_id"]: sum(r["words_by_lang"]) for r in found}[4] >= 2 * (TEXT_AT_ONCE // 5)


def test_no_labels_give_no_language(spark):
    none = spark.createDataFrame([(1, "some text", None), (2, None, "a")], "doc_id long, text string, lang string")
    assert train_on(none).languages == [] == train([], []).languages
    assert [r["lang"] for r in identify(none, train_on(none)).collect()] == ["und", "und"]

"""The structures that tasks build, each against its plain definition."""

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.llm import toxicity, words
from foliomill.llm.arrays import (
    clip_intervals,
    find_covered_intervals,
    expand_intervals,
    complement_intervals,
)
from foliomill.llm.compact_windows import compact_windows
from foliomill.llm.flow import Arc, min_cost_max_flow
from foliomill.llm.fm_index import FMIndex, suffix_array
from foliomill.llm.sentences import split_sentences
from foliomill.llm.string_kernel import (
    DEGREE,
    GAP_DECAY,
    MOST_SKIPPED,
    JoinedWordUpperBound,
    LandmarkKernel,
)
from foliomill.llm.wavelet import WaveletMatrix
from tests.llm.made_up import (
    make_edge_case_rows,
    plain_words,
    generate_text,
    spaced_words,
)

no_deadline_settings = settings(deadline=None, max_examples=60)
intervals = st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8)), max_size=12)


@no_deadline_settings
@given(st.lists(st.text(), max_size=6))
def test_words_are_those_of_the_regular_expressions(texts):
    encoded = pa.array([text.encode() for text in texts], pa.binary())
    for separators, expected in (
        (words.WHITESPACE, spaced_words),
        (words.NON_ALPHANUMERIC_ASCII, plain_words),
    ):
        found = words.split_words(encoded, separators)
        spelled = [word.decode() for word in found.spelled.to_pylist()]
        assert [spelled[a:b] for a, b in zip(found.bounds, found.bounds[1:])] == [
            *map(expected, texts)
        ]


def test_a_full_memory_of_words_starts_afresh(monkeypatch):
    monkeypatch.setattr(words, "_MOST_REMEMBERED_WORDS", 2)
    lengths = words.remembering(pa.compute.binary_length)
    for batch in ([b"a", b"bb", b"a"], [b"bb", b"ccc"], [], [b"a", b"dddd"]):
        assert lengths(pa.array(batch, pa.large_binary())).to_pylist() == [
            *map(len, batch)
        ]


@no_deadline_settings
@given(intervals, st.integers(1, 4))
def test_intervals_are_covered_and_clipped_point_by_point(spans, times):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    depth = {
        p: sum(start <= p < start + length for start, length in spans)
        for p in range(40)
    }
    deep = find_covered_intervals(starts, starts + lengths, times)
    assert expand_intervals(*deep)[1].tolist() == [
        p for p in depth if depth[p] >= times
    ]
    assert (deep[0][1:] > deep[1][:-1]).all()
    shallow = clip_intervals(starts, starts + lengths, complement_intervals(deep))[1:]
    assert set(expand_intervals(*shallow)[1]) == {
        p for p in depth if 0 < depth[p] < times
    }


@pytest.mark.parametrize(
    "length, alphabet", [(0, 5), (1, 1), (256, 2), (700, 300), (70_000, 70_000)]
)
def test_a_wavelet_matrix_answers_like_its_sequence(length, alphabet):
    random = np.random.default_rng(length)
    symbols = random.integers(alphabet, size=length)
    stored = WaveletMatrix.of(symbols).to_bytes()
    assert len(stored) <= (length / 8 + 32) * max(alphabet - 1, 1).bit_length()
    matrix = WaveletMatrix.from_bytes(stored, length)
    assert (
        matrix.symbols().tolist()
        == matrix.access(np.arange(length)).tolist()
        == symbols.tolist()
    )
    asked = random.integers(-1, 2 * alphabet, size=50)
    places = random.integers(length + 1, size=50)
    assert matrix.rank(asked, places).tolist() == [
        (symbols[:p] == s).sum() for s, p in zip(asked, places)
    ]
    for symbol, count in zip(asked.tolist(), matrix.count(asked)):
        assert (
            matrix.select(symbol, np.arange(count)).tolist()
            == np.flatnonzero(symbols == symbol).tolist()
        )


@no_deadline_settings
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
    st.lists(st.integers(-1, 4), min_size=1, max_size=4),
)
def test_an_fm_index_locates_every_occurrence(unit, repeats, phrase):
    text = unit * repeats
    ended = [*text, 0]
    assert suffix_array(np.array(ended)).tolist() == sorted(
        range(len(ended)), key=lambda i: ended[i:]
    )
    index = FMIndex(np.array(text, int), sample_every=5)
    rows = expand_intervals(
        *index.search(np.array(phrase), np.array([0]), np.array([len(phrase)]))
    )[1]
    assert sorted(index.locate(rows)) == [
        i for i in range(len(text)) if text[i : i + len(phrase)] == phrase
    ]


@no_deadline_settings
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_compact_windows_are_the_wide_subtrees_of_the_cartesian_tree(texts, width):
    values = [value for text in texts for value in text]

    def subtrees(text, left, right):
        if right - left < width:
            return []
        centre = min(range(left, right), key=values.__getitem__)
        return [
            *subtrees(text, left, centre),
            (text, left, centre, right),
            *subtrees(text, centre + 1, right),
        ]

    bounds = np.cumsum([0, *map(len, texts)])
    found = compact_windows(
        np.array(values, np.uint64) << 32, (bounds[:-1], bounds[1:]), width
    )
    assert list(zip(*found)) == [
        w for t in range(len(texts)) for w in subtrees(t, *bounds[t : t + 2])
    ]


@no_deadline_settings
@given(
    st.lists(
        st.tuples(*[st.integers(0, 3)] * 2, st.integers(0, 2), st.integers(0, 4)),
        max_size=7,
    )
)
def test_the_flow_is_the_cheapest_of_the_greatest(links):
    arcs = [Arc(*link) for link in links]

    def worth(flow):
        net = [
            sum(f * ((a.head == node) - (a.tail == node)) for a, f in zip(arcs, flow))
            for node in range(4)
        ]
        return (
            (net[3], -sum(a.cost * f for a, f in zip(arcs, flow)))
            if net[1] == net[2] == 0
            else (-1, 0)
        )

    flows = list(product(*(range(arc.capacity + 1) for arc in arcs)))
    found = tuple(min_cost_max_flow(arcs, 0, 3))
    assert found in flows and worth(found) == max(map(worth, flows))


@no_deadline_settings
@given(st.lists(st.text("abé", min_size=1, max_size=9), min_size=1, max_size=6))
def test_the_string_kernel_sums_over_all_shared_subsequences(spelled):
    def inner(one, other):
        places = [combinations(range(len(word) + 2), 3) for word in (one, other)]
        return sum(
            GAP_DECAY ** (a[2] - a[0] + b[2] - b[0] - 4)
            for a, b in product(*places)
            if max(a[2] - a[0], b[2] - b[0]) <= 2 + MOST_SKIPPED
            and [f" {one} "[i] for i in a] == [f" {other} "[i] for i in b]
        )

    encoded = pa.array([word.encode() for word in spelled])
    norm = {word: inner(word, word) ** 0.5 for word in spelled}
    expected = [
        [(inner(a, b) / norm[a] / norm[b]) ** DEGREE for b in spelled[:2]]
        for a in spelled
    ]
    assert np.allclose(LandmarkKernel(encoded[:2]).values(encoded), expected, atol=1e-6)


@no_deadline_settings
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=8), st.integers(-3, 3), max_size=4
    ),
    st.lists(st.text("abé語", min_size=1, max_size=6), min_size=1, max_size=5),
)
def test_no_joined_pair_outweighs_its_ceiling(landmarks, spelled):
    def encoded(strings):
        return pa.array([string.encode() for string in strings], pa.large_binary())

    kernel = LandmarkKernel(encoded(landmarks))
    coefficients = np.fromiter(landmarks.values(), float)
    left, right = np.indices((len(spelled), len(spelled))).reshape(2, -1)
    pulls = kernel.weights_and_pulls(encoded(spelled), coefficients)[1]
    ceilings = JoinedWordUpperBound(kernel, coefficients).of_pairs(
        encoded(spelled), pulls, left, right
    )
    joined = encoded(map("".join, product(spelled, repeat=2)))
    assert (kernel.weighted(joined, coefficients) <= ceilings).all()
    closer = JoinedWordUpperBound(kernel, coefficients).of_joined(joined)
    assert (kernel.weighted(joined, coefficients) <= closer).all()


def test_only_pairs_that_can_raise_a_score_meet_the_kernel(monkeypatch):
    # The split insult is made up for the test.
    texts = [generate_text(500, 0).encode(), b"what a block head"]
    kernel = LandmarkKernel(pa.array([b"blockhead"], pa.large_binary()))
    weigh, weighed = kernel.weighted, []

    def recording(joined, coefficients):
        weighed.extend(joined.to_pylist())
        return weigh(joined, coefficients)

    monkeypatch.setattr(kernel, "weighted", recording)
    found = toxicity._make_toxicity_scorer(kernel, np.array([2.0]))(
        split_sentences(pa.array(texts))
    )
    others = weigh(pa.array([b"what", b"a"], pa.large_binary()), np.array([2.0])).sum()
    assert not found[:-1].any() and found[-1] == pytest.approx(0.8 + others, abs=1e-5)
    assert weighed == [b"blockhead"]


def test_a_pair_that_is_a_bit_like_several_landmarks_does_not_meet_the_kernel(
    monkeypatch,
):
    kernel = LandmarkKernel(
        pa.array([b"blocks", b"header", b"lockheed"], pa.large_binary())
    )
    coefficients = np.full(3, 2.0)
    weigh = kernel.weighted
    weighed = []

    def recording(joined, coefficients):
        weighed.extend(joined.to_pylist())
        return weigh(joined, coefficients)

    monkeypatch.setattr(kernel, "weighted", recording)
    # The split words are made up for the test.
    sentences = split_sentences(pa.array([b"bloc khead", b"lock heed"]))
    harmless, toxic = toxicity._make_toxicity_scorer(kernel, coefficients)(sentences)
    assert harmless == 0 < toxic and weighed == [b"lockheed"]


@pytest.mark.parametrize("n_landmarks", [0, 1, 300])
def test_ceilings_leave_every_score_exactly_as_it_is(monkeypatch, n_landmarks):
    random = np.random.default_rng(n_landmarks)
    # Made-up words in more characters than the ceilings tell apart.
    foreign = [
        "".join(map(chr, word)) for word in random.integers(0x4E00, 0x4E80, (100, 4))
    ]
    landmarks = list(dict.fromkeys([*foreign, *generate_text(500, 1).split()]))[
        :n_landmarks
    ]
    kernel = LandmarkKernel(
        pa.array([word.encode() for word in landmarks], pa.large_binary())
    )
    coefficients = random.uniform(-1, 2, n_landmarks)
    texts = [text or "" for _, text, _ in make_edge_case_rows()] + [
        f"{w[:2]} {w[2:]}" for w in foreign
    ]
    sentences = split_sentences(pa.array([text.encode() for text in texts]))

    found = toxicity._make_toxicity_scorer(kernel, coefficients)(sentences)
    for bound in ("of_pairs", "of_joined"):
        monkeypatch.setattr(
            JoinedWordUpperBound, bound, lambda *given: np.full(len(given[-1]), np.inf)
        )
    assert np.array_equal(
        found, toxicity._make_toxicity_scorer(kernel, coefficients)(sentences)
    )
    assert found.any() == (coefficients > 1.2).any()

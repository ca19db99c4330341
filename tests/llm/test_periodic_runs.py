from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starloom.llm.periodic_runs import SHORTEST, Run, collapse, find_runs, periodicity_report, runs_of


def brute_force(words):
    """Every stretch that repeats with some period, can't be extended and has no smaller period."""
    runs = []
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            stretch = words[start:end + q]
            smallest = all(any(stretch[i] != stretch[i + p] for i in range(length - p)) for p in range(1, q))
            if length >= max(SHORTEST, 2 * q) and smallest:
                runs.append(Run(start, length, q))
            start = end + 1
    return sorted(runs, key=lambda r: (r.start, r.period))


def texts(seed):
    rng = random.Random(seed)
    for letters, size in ((1, 30), (2, 60), (2, 90), (3, 60), (9, 80), (2, 11), (1, 12), (40, 150)):
        words = [rng.randrange(letters) for _ in range(size)]
        yield words
        at, period = rng.randrange(size // 2), rng.randrange(1, 9)
        yield words[:at] + [words[at + i % period] for i in range(size - at)]  # made to repeat from there on
        yield words[:at] * 3 + words[at:]


@pytest.mark.parametrize("seed", range(10))
def test_runs_equal_brute_force(seed):
    for words in texts(seed):
        assert find_runs(np.array(words, np.int64)) == brute_force(words), words


def test_fibonacci_words_have_nested_runs():
    a, b = [0], [0, 1]
    for _ in range(9):
        a, b = b, b + a
    assert find_runs(np.array(b)) == brute_force(b)


def test_text_of_one_repeated_word_takes_little_time():
    assert runs_of("word " * 300_000)[1] == [Run(0, 300_000, 1)]
    line = " ".join(f"w{i}" for i in range(997))
    assert runs_of(f"{line} " * 300)[1] == [Run(0, 997 * 300, 997)]


def test_repeats_go_and_the_first_period_stays():
    words, runs = runs_of("start " + "a b c " * 5 + "a end")
    assert runs == [Run(1, 16, 3)] and collapse(words, runs) == b"start a b c end"


def test_report_has_a_row_for_every_document(documents_of):
    # A no-break space is no ASCII white space, so it joins two letters to one word.
    odd = [None, "", " \t\n", "one", "A a " * 6, "a\u00a0b " * 12, "x " * 11, "A a " * 6]
    rows = periodicity_report(documents_of(*odd)).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        *[(0, None, None, None, None)] * 4, (1, 0, 12, 2, 6000), (1, 0, 12, 1, 12000), (0, None, None, None, None),
        (1, 0, 12, 2, 6000)]
    assert [r.collapsed_sha256 == empty for r in rows] == [True] * 3 + [False] * 5
    assert rows[4].runs_sha256 == hashlib.sha256(b"0,12,2\n").hexdigest() and rows[0].runs_sha256 == empty
    assert periodicity_report(documents_of()).count() == 0

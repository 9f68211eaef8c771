"""Spark's word tokens equal Python's Unicode ``\\w+`` runs, lower-cased after splitting."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockyard.plans.text import words_of

# Letters, numbers and separators from several scripts, including case-sensitive
# specials (dotted capital I, final sigma, sharp s, title-case digraphs), superscripts,
# Roman numerals, fractions, combining marks, apostrophes, tabs and emoji.
ALPHABET = list(
    "abcXYZ_019 \t,.;:!?'’-—/\"()"
    "ÀéüßẞİıǅǄǈΣσςΑΒΓΔΟΩάΐЖжЁёЯ"
    "한국어서울가나다漢字中文日本語"
    "²³¹⁴½¼Ⅻⅻ٣५〇"
    "́̈‍"
    "😀🚲👍🏽"
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=20, max_size=60))
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = sorted(r.word for r in words_of(df).collect())
    expected = sorted(w.lower() for line in lines if line for w in re.findall(r"[^\W]+", line))
    assert got == expected

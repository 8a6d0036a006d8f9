"""Mistake count of an answer to a matching question.

A matching key such as ``1A2B3C`` pairs items with options; digits are item
numbers, so only the remaining characters are compared position by position.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_mistakes(answer: Column, key: Column, compare_last: bool = False) -> Column:
    """Key length minus the positions where answer and key agree.

    Digits 0-9 are removed from both texts first. By default the last answer
    character is never compared, so a perfect answer counts one mistake; this
    is how the classroom system has always scored matching questions.
    ``compare_last=True`` compares every position, so a perfect answer counts
    zero. Positions beyond the key never match, so longer answers are fine.
    Pure JVM expression: ``split`` on the empty pattern gives code points and
    an indexed ``filter`` avoids ``sequence``, which counts down when empty.
    """
    key_letters = F.regexp_replace(key, "[0-9]", "")
    answer_letters = F.regexp_replace(answer, "[0-9]", "")
    k, a = F.split(key_letters, ""), F.split(answer_letters, "")
    # Splitting an empty text gives one empty element, so lengths come from the texts.
    k_len = F.length(key_letters)
    a_len = F.length(answer_letters)
    limit = a_len if compare_last else a_len - F.lit(1)

    def agrees(c: Column, i: Column) -> Column:
        return (i < limit) & (i < k_len) & (c == F.get(k, i))

    return (k_len - F.size(F.filter(a, agrees))).cast("int")

"""Cut texts at single spaces, so that each distinct unit is tokenized once.

Byte-level and word-piece vocabularies never join a character to a space that
follows it, so a text's tokens are those of its units in turn.  Words repeat
far more than texts do, which makes the tokens of a unit worth keeping.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Any

#: Units kept by a worker.  Frequent units come early; later ones are computed for each batch that has them.
MOST_UNITS = 150_000
#: A space between two other characters that aren't white space.
_LONE_SPACE = re.compile(r" (?<=\S )(?=\S)")


def unit_values(store: dict[str, Any], texts: Sequence[str],
                compute: Callable[[list[str]], Sequence[Any]]) -> list[list[Any]]:
    """For each text, the values of its units in order.

    All but the first unit begin with the space they were cut at; ``store``
    keeps their values under the unit without it.
    """
    split = [_LONE_SPACE.split(text) for text in texts]
    missing = list(set().union(*split) - store.keys())
    store.update(zip(missing, compute([" " + unit for unit in missing])))
    firsts = compute([units[0] for units in split])
    values = [[first, *map(store.__getitem__, units[1:])] for first, units in zip(firsts, split)]
    if len(store) > MOST_UNITS:
        for unit in missing:
            del store[unit]
    return values

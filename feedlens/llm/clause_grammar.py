"""Weighted finite-state transducers over the words of a clause.

A transducer reads one symbol at a time. Its arc for a state and a symbol gives the
next state, the symbol that the next transducer reads, and a factor. Composed
transducers work as one: factors multiply. The weight of a clause is the sum over
its path, times the factor of the state it ends in.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from typing import Hashable

WORD, INSULT, THREAT, TARGET, NEGATION, REPORT = SYMBOLS = ("word", "insult", "threat", "target", "negation", "report")


@dataclass(frozen=True)
class Transducer:
    start: Hashable
    #: (state, symbol): (next state, symbol passed on, factor). Without an arc the
    #: state stays, and the symbol passes on as it is.
    arcs: dict[tuple[Hashable, str], tuple[Hashable, str, float]]
    ends: dict[Hashable, float] = field(default_factory=dict)  # 1 where not given

    def step(self, state: Hashable, symbol: str) -> tuple[Hashable, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def weight(self, clause: Iterable[tuple[str, float]]) -> float:
        """The weight of a clause, given as symbols with weights of their own."""
        state, total = self.start, 0.0
        for symbol, own in clause:
            state, _, factor = self.step(state, symbol)
            total += own * factor
        return total * self.ends.get(state, 1.0)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that passes what `first` puts out to `second`."""
    start = (first.start, second.start)
    arcs, ends, waiting = {}, {}, [start]
    while waiting:
        state = waiting.pop()
        if state in ends:
            continue
        ends[state] = first.ends.get(state[0], 1.0) * second.ends.get(state[1], 1.0)
        for symbol in SYMBOLS:
            a, passed, x = first.step(state[0], symbol)
            b, put_out, y = second.step(state[1], passed)
            arcs[state, symbol] = (a, b), put_out, x * y
            waiting.append((a, b))
    return Transducer(start, arcs, ends)


#: A negation reaches up to three words. It is spent on a target ("not you, idiot"
#: still insults) and takes most of an insult's weight and all of a threat's.
NEGATED = Transducer(0, {
    **{(n, NEGATION): (3, WORD, 0.0) for n in range(4)},
    **{(n, symbol): (n - 1, symbol, 1.0) for n in (1, 2, 3) for symbol in (WORD, REPORT)},
    **{(n, TARGET): (0, WORD, 0.0) for n in (1, 2, 3)},
    **{(n, INSULT): (0, WORD, 0.2) for n in (1, 2, 3)},
    **{(n, THREAT): (0, WORD, 0.0) for n in (1, 2, 3)},
})

#: What follows a verb of speaking is somebody else's.
REPORTED = Transducer("own", {
    ("own", REPORT): ("reported", WORD, 0.0),
    **{("reported", symbol): ("reported", symbol, 0.4) for symbol in (INSULT, THREAT, TARGET, WORD)},
})

#: An insult weighs more once somebody is addressed, and so does the address that
#: follows an insult. A threat needs a target, before or after it.
DIRECTED = Transducer("nobody", {
    ("nobody", TARGET): ("addressed", WORD, 0.0),
    ("nobody", INSULT): ("insulted", WORD, 1.0),
    ("nobody", THREAT): ("threatened", WORD, 0.0),
    ("insulted", TARGET): ("addressed", WORD, 0.5),
    ("insulted", THREAT): ("threatened", WORD, 0.0),
    ("threatened", TARGET): ("addressed", WORD, 1.0),
    ("threatened", INSULT): ("threatened", WORD, 1.0),
    ("threatened", THREAT): ("threatened", WORD, 0.0),
    ("addressed", TARGET): ("addressed", WORD, 0.0),
    ("addressed", INSULT): ("addressed", WORD, 1.5),
    ("addressed", THREAT): ("addressed", WORD, 1.0),
})

#: A word on its own is no clause.
SPOKEN = Transducer(0, {(n, symbol): (min(n + 1, 2), symbol, 1.0) for n in range(3) for symbol in SYMBOLS}, {0: 0.0, 1: 0.0})

PARTS = (SPOKEN, NEGATED, REPORTED, DIRECTED)
GRAMMAR = reduce(compose, PARTS)

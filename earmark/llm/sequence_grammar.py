"""Editing symbol sequences at the least cost, with the work shared through a grammar.

A sequence of turns is one symbol a turn. Repeated neighbours become rules by
Re-Pair: the most frequent pairs get a symbol of their own, round after round, over
all sequences together. Editing is a walk through a small automaton, so what a run
of turns can cost is a matrix over the automaton's states, and a longer run's
matrix is the min-plus product of its halves'. Each rule is worked out once, from
the rules below it, and used wherever it occurs.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# States by what the edited turns end with: nothing, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ENDS = (NOTHING, ASSISTANT)
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# Symbols: a role's initial ('o' for any other) and what is wrong with the turn.
ROLES = "suao"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
FAULTS = range(4)
FIRST_SYMBOL = ord("A")
FIRST_RULE = 0x4E00

# A cell is the least cost between two states and its first audit; the audit is a rope,
# that is a text or a pair of ropes, so that joining two takes no copy.
Rope = str | tuple
Cell = tuple[int, Rope]
Matrix = dict[tuple[int, int], Cell]


def symbol(role: str, fault: int) -> str:
    """The character that stands for a turn."""
    return chr(FIRST_SYMBOL + ROLES.index(role) * len(FAULTS) + fault)


def flat(rope: Rope) -> str:
    """The text of a rope, without recursion."""
    parts, open_ = [], [rope]
    while open_:
        top = open_.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            open_ += (top[1], top[0])
    return "".join(parts)


def _better(a: Cell | None, b: Cell) -> Cell:
    """The cheaper cell; of equal ones that with the smaller audit, which is read only then."""
    if a is None or b[0] < a[0]:
        return b
    return b if b[0] == a[0] and flat(b[1]) < flat(a[1]) else a


def joined(first: Matrix, second: Matrix) -> Matrix:
    """Min-plus product: the least cost of one run of turns after another."""
    out: Matrix = {}
    for (i, k), (cost, audit) in first.items():
        for j in STATES:
            if (then := second.get((k, j))) is not None:
                both = (audit, then[1]) if audit and then[1] else audit or then[1]
                out[i, j] = _better(out.get((i, j)), (cost + then[0], both))
    return out


def _next(state: int) -> int:
    """Where a user or assistant turn leads: each follows the other, and the user begins."""
    return ASSISTANT if state == USER else USER


# Nothing, one or two inserted turns; more are never the cheapest.
_STAY: Matrix = {(i, i): (0, "") for i in STATES}
_ONE: Matrix = {(i, _next(i)): (INSERT_COST, INSERT) for i in STATES}
INSERTED: Matrix = reduce(
    lambda found, cell: found | {cell[0]: _better(found.get(cell[0]), cell[1])}, [*_ONE.items(), *joined(_ONE, _ONE).items()], _STAY
)


def _turn(role: str, fault: int) -> Matrix:
    out: Matrix = {(i, i): (DELETE_COST, DELETE) for i in STATES}
    if fault in (BLANK, DUPLICATE):
        return out
    stays = TRUNCATED_COST if fault == TRUNCATED else 0
    for i in STATES:
        out[i, _next(i)] = _better(out.get((i, _next(i))), (stays + REROLE_COST, REROLE))
        if role == {USER: "u", ASSISTANT: "a"}[_next(i)]:
            out[i, _next(i)] = _better(out[i, _next(i)], (stays, KEEP))
    if role == "s":
        out[NOTHING, SYSTEM] = (stays, KEEP)
    return out


class Repairs:
    """Matrices of all symbols and rules, and the cheapest repair of any sequence of them."""

    def __init__(self, rules: list[str]):
        self.matrices = {symbol(role, fault): joined(INSERTED, _turn(role, fault)) for role, fault in product(ROLES, FAULTS)}
        for number, (left, right) in enumerate(rules):
            self.matrices[chr(FIRST_RULE + number)] = joined(self.matrices[left], self.matrices[right])

    def cheapest(self, sequence: str) -> tuple[int, str]:
        """Least cost and its audit; of equally cheap ones the first in ASCII order."""
        runs = [self.matrices[s] for s in sequence]
        while len(runs) > 1:  # by halves, so that audits stay balanced ropes
            runs = [joined(*runs[i : i + 2]) if i + 1 < len(runs) else runs[i] for i in range(0, len(runs), 2)]
        whole = joined(runs[0], INSERTED) if runs else INSERTED
        cost, audit = reduce(_better, [whole[NOTHING, end] for end in ENDS if (NOTHING, end) in whole], None)
        return cost, flat(audit)


def learn_rules(sequences: DataFrame, column: str = "sequence", rounds: int = 4, rules_a_round: int = 40) -> list[str]:
    """Pairs of symbols to replace, in order: rule n is written as character ``FIRST_RULE`` + n.

    Each round counts the neighbours of all sequences and takes the most frequent
    pairs (those that occur twice or more). How many are taken changes how much
    work is shared, never a result.
    """
    rules: list[str] = []
    for _ in range(rounds):
        seen = replaced(sequences, rules, column).select(F.col(column).alias("s")).where(F.length("s") > 1)
        from_first, from_second = F.regexp_extract_all("s", F.lit(".."), F.lit(0)), F.regexp_extract_all(F.substring("s", 2, 2**31 - 1), F.lit(".."), F.lit(0))
        pairs = seen.select(F.explode(F.concat(from_first, from_second)).alias("pair"))
        counted = pairs.groupBy("pair").count().where(F.col("count") > 1).orderBy(F.desc("count"), "pair").limit(rules_a_round)
        found = [r["pair"] for r in counted.collect()]
        if not found:
            break
        rules += found
    return rules


def replaced(sequences: DataFrame, rules: list[str], column: str = "sequence") -> DataFrame:
    """``sequences`` with every rule applied from left to right, in the order of the rules."""
    return sequences.withColumn(column, reduce(lambda s, rule: F.replace(s, F.lit(rule[1]), F.lit(chr(FIRST_RULE + rule[0]))), enumerate(rules), F.col(column)))

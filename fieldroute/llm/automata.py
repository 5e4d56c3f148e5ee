"""Probabilistic automata learned from example strings by merging compatible prefix-tree states."""

from __future__ import annotations

from math import log, log2, sqrt


class Automaton:
    """Counts of a deterministic automaton; state 0 is the start.

    ``arcs[s]`` maps a symbol to [times taken, next state], ``ends[s]`` counts strings that end in s.
    """

    def __init__(self, strings: list[str], alpha: float = 0.05):
        self.arcs: list[dict] = [{}]
        self.ends = [0]
        for string in strings:
            state = 0
            for symbol in string:
                if symbol not in self.arcs[state]:
                    self.arcs[state][symbol] = [0, len(self.arcs)]
                    self.arcs.append({})
                    self.ends.append(0)
                arc = self.arcs[state][symbol]
                arc[0] += 1
                state = arc[1]
            self.ends[state] += 1
        self.bound = sqrt(0.5 * log(2 / alpha))
        self._merge_states()

    def _visits(self, state: int) -> int:
        return self.ends[state] + sum(n for n, _ in self.arcs[state].values())

    def _differ(self, a: int, na: int, b: int, nb: int) -> bool:
        """Hoeffding's test: the two frequencies can't come from one probability."""
        return na and nb and abs(a / na - b / nb) > self.bound * (1 / sqrt(na) + 1 / sqrt(nb))

    def _compatible(self, p: int, q: int) -> bool:
        todo = [(p, q)]
        while todo:
            p, q = todo.pop()
            np_, nq = self._visits(p), self._visits(q)
            if self._differ(self.ends[p], np_, self.ends[q], nq):
                return False
            for symbol in self.arcs[p].keys() | self.arcs[q].keys():
                a, b = self.arcs[p].get(symbol), self.arcs[q].get(symbol)
                if self._differ(a[0] if a else 0, np_, b[0] if b else 0, nq):
                    return False
                if a and b:
                    todo.append((a[1], b[1]))
        return True

    def _fold(self, p: int, q: int) -> None:
        """Adds the tree below ``q`` to state ``p``."""
        todo = [(p, q)]
        while todo:
            p, q = todo.pop()
            self.ends[p] += self.ends[q]
            for symbol, (n, below) in self.arcs[q].items():
                if arc := self.arcs[p].get(symbol):
                    arc[0] += n
                    todo.append((arc[1], below))
                else:
                    self.arcs[p][symbol] = [n, below]

    def _merge_states(self) -> None:
        """Settles states in order of weight; each next one joins the first settled state it is compatible with."""
        settled = [0]
        while True:
            inside = set(settled)
            border = [(arc[0], -state, symbol) for state in settled for symbol, arc in self.arcs[state].items() if arc[1] not in inside]
            if not border:
                return
            _, state, symbol = max(border)
            arc = self.arcs[-state][symbol]
            for home in settled:
                if self._compatible(home, arc[1]):
                    below, arc[1] = arc[1], home
                    self._fold(home, below)
                    break
            else:
                settled.append(arc[1])

    def bits(self, string: str, unseen: float = 1e-3) -> float:
        """Log2 probability of the string; steps never seen count ``unseen``."""
        state, total = 0, 0.0
        for i, symbol in enumerate(string):
            arc = self.arcs[state].get(symbol)
            if not arc:
                return total + (len(string) - i + 1) * log2(unseen)
            total += log2(arc[0] / self._visits(state))
            state = arc[1]
        return total + log2(max(self.ends[state] / self._visits(state), unseen))

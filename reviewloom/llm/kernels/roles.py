"""Repair conversation role sequences at minimum cost and render them with a chat template."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa

# The state machine's initial state. Every other state is the role of the previous turn.
START_STATE = ""

ROWS_PER_SLICE = 256

# Maps each end state to its minimum cost and the corresponding state sequence.
Paths = dict[str, tuple[float, list[str]]]

MESSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "name": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "n_turns": pa.int64(),
        }
    )
)
COUNT_FIELDS = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")
RENDERED_TYPE = pa.struct(
    {"text": pa.string(), "messages": MESSAGES_TYPE}
    | dict.fromkeys(COUNT_FIELDS, pa.int64())
)


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles and repair costs.

    ``aliases`` maps alternative names to roles at no cost. Assigning a role to a turn whose role
    is missing or unknown costs ``naming``, and changing a known role costs ``relabel``.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("user", "system"),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "system": ("user",),
            "tool": ("assistant",),
        }
    )
    final: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "function": "tool",
        }
    )
    naming: int = 1
    merge: int = 2
    insert: int = 3
    relabel: int = 4


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of each message, and the separator between merged turns.

    Turn text is not escaped. If it may contain these delimiters, rely on the message spans.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


def shortest_paths(
    entry: str, steps: Sequence[Mapping[str, Mapping[str, float]]]
) -> Paths:
    """Return the minimum-cost (Viterbi) path to each state, given per-step transition costs."""
    costs, backpointers = {entry: 0}, []
    for step in steps:
        prev = {
            dst: min(costs, key=lambda src: costs[src] + step[src][dst])
            for dst in step[entry]
        }
        costs = {dst: costs[src] + step[src][dst] for dst, src in prev.items()}
        backpointers.append(prev)

    def backtrack(state: str) -> list[str]:
        path = [state]
        for prev in reversed(backpointers[1:]):
            path.append(prev[path[-1]])
        return path[::-1]

    return {state: (cost, backtrack(state)) for state, cost in costs.items()}


class TurnRepairer:
    """A state machine of valid role sequences, with a repair cost for every transition."""

    def __init__(self, rules: TurnRules):
        self.rules = rules
        self.roles = [role for role in rules.follows if role != START_STATE]
        self.states = [START_STATE, *self.roles]
        referenced = {
            *rules.final,
            *(role for roles in rules.follows.values() for role in roles),
        }
        if START_STATE not in rules.follows or not referenced <= set(self.roles):
            raise ValueError("The rules must say what follows the start and each role.")
        self._ways = {state: self._ways_from(state) for state in self.states}
        self._endings = {
            state: min(
                (paths[role] for role in rules.final if role in paths),
                key=len,
                default=None,
            )
            for state, paths in self._ways.items()
        }
        if self._endings[START_STATE] is None:
            raise ValueError("The rules allow no conversation.")
        self._turn_costs = {
            role: self._costs_of_turn(role) for role in (None, *self.roles)
        }

    def _costs_of_turn(self, role: str | None) -> dict[str, dict[str, float]]:
        penalty = self.rules.relabel if role else self.rules.naming
        return {
            state: {
                dst: self._step(state, dst)[0] + penalty * (dst != role)
                for dst in self.roles
            }
            for state in self.states
        }

    def _ways_from(self, origin: str) -> dict[str, tuple[str, ...]]:
        """Find the shortest role sequence to each reachable state by breadth-first search."""
        paths = {origin: ()}
        for state in (frontier := [origin]):
            for role in self.rules.follows[state]:
                if role not in paths:
                    paths[role] = (*paths[state], role)
                    frontier.append(role)
        return paths

    def _step(self, state: str, role: str) -> tuple[float, tuple[str, ...] | None]:
        """Return the cost of moving to ``role`` and the empty turns to insert (None to merge)."""
        options = [(self.rules.merge if role == state else math.inf, None)]
        for next_role in self.rules.follows[state]:
            if role in self._ways[next_role]:
                inserted_roles = (next_role, *self._ways[next_role][role])[:-1]
                options.append(
                    (self.rules.insert * len(inserted_roles), inserted_roles)
                )
        return min(options, key=lambda option: option[0])

    def known_role(self, name: str | None) -> str | None:
        name = (name or "").strip().lower()
        name = self.rules.aliases.get(name, name)
        return name if name in self.roles else None

    def cheapest(self, input_roles: tuple[str | None, ...], entry: str) -> Paths:
        """Return the minimum-cost repair of ``input_roles`` for each possible last role."""
        return shortest_paths(entry, [self._turn_costs[role] for role in input_roles])

    def best_path(self, paths: Paths, exit_state: str | None) -> list[str]:
        """Return the path to ``exit_state``, or the minimum-cost path if none is given.

        The cost includes any empty turns needed to reach a valid final role.
        """
        total_costs = {
            state: cost + self.rules.insert * len(self._endings[state])
            for state, (cost, _) in paths.items()
            if self._endings[state] is not None
        }
        return paths[exit_state or min(total_costs, key=total_costs.get)][1]

    def render(
        self,
        texts: list[str],
        roles: list[str],
        entry: str,
        is_last: bool,
        template: ChatTemplate,
    ) -> dict:
        """Render one part of a conversation. Its final message is closed only if ``is_last``."""
        fragments, messages, state, length, n_merged = [], [], entry, 0, 0

        def write(fragment: str) -> int:
            nonlocal length
            fragments.append(fragment)
            length += len(fragment)
            return length

        def start_message(role: str, prefix: str) -> None:
            nonlocal state
            start, state = write(prefix), role
            messages.append({"name": role, "start": start, "end": start, "n_turns": 0})

        def open_messages(new_roles: Sequence[str]) -> None:
            for role in new_roles:
                opening = template.opening.replace("{role}", role)
                start_message(
                    role,
                    opening if state == START_STATE else template.closing + opening,
                )

        for text, role in zip(texts, roles):
            inserted_roles = self._step(state, role)[1]
            n_merged += inserted_roles is None
            if inserted_roles is not None:
                open_messages((*inserted_roles, role))
            elif messages:
                write(template.joiner)
            else:
                start_message(role, template.joiner)
            messages[-1].update(end=write(text), n_turns=messages[-1]["n_turns"] + 1)
        if is_last:
            open_messages(self._endings[state])
            write(template.closing)
        return {
            "text": "".join(fragments),
            "messages": messages,
            "n_turns": len(texts),
            "n_merged": n_merged,
            "n_inserted": sum(not message["n_turns"] for message in messages),
        }


def part_costs(
    batches: Iterable[pa.RecordBatch], repairer: TurnRepairer
) -> Iterator[pa.RecordBatch]:
    """Replace each part's ``roles`` with its minimum ``costs`` by entry state and exit role."""
    for batch in batches:
        costs = []
        for names in batch["roles"]:
            input_roles = tuple(map(repairer.known_role, names.as_py()))
            entry_paths = (
                repairer.cheapest(input_roles, entry) for entry in repairer.states
            )
            costs.append(
                [[cost for cost, _ in paths.values()] for paths in entry_paths]
            )
        costs = pa.array(costs, pa.list_(pa.list_(pa.float64())))
        yield batch.drop_columns("roles").append_column("costs", costs)


def join_parts(run: pa.Table) -> pa.Table:
    """Merge a run's parts into one, numbered by ``run``, via the min-plus product of ``costs``."""
    matrices = np.array(run.sort_by("part")["costs"].to_pylist())
    costs = reduce(lambda a, b: (a[:, :, None] + b[1:]).min(axis=1), matrices)
    first = run[:1]
    return pa.table(
        {
            "conversation": first["conversation"],
            "part": first["run"],
            "costs": [costs.tolist()],
        }
    )


def resolve_part_states(run: pa.Table, repairer: TurnRepairer) -> pa.Table:
    """Return each part's ``entry`` and ``exit`` state on the minimum-cost path through its run."""
    run = run.sort_by("part")
    entry, exit_state = (run[name][0].as_py() for name in ("entry", "exit"))
    steps = [
        {
            state: dict(zip(repairer.roles, costs))
            for state, costs in zip(repairer.states, matrix)
        }
        for matrix in run["costs"].to_pylist()
    ]
    *intermediate, _ = repairer.best_path(shortest_paths(entry, steps), exit_state)
    states = run.select(["conversation", "part"]).append_column(
        "entry", [[entry, *intermediate]]
    )
    return states.append_column(
        "exit", pa.array([*intermediate, exit_state], pa.string())
    )


def render_parts(
    batches: Iterable[pa.RecordBatch], repairer: TurnRepairer, template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    """Repair and render each part. A null ``exit`` marks the last part of a conversation."""
    find_paths = lru_cache(maxsize=256)(repairer.cheapest)
    rules = repairer.rules

    def repair_part(turns: list[dict], entry: str, exit_state: str | None) -> dict:
        input_roles = tuple(repairer.known_role(turn["role"]) for turn in turns)
        roles = repairer.best_path(find_paths(input_roles, entry), exit_state)
        texts = [turn["text"] for turn in turns]
        part = repairer.render(texts, roles, entry, exit_state is None, template)
        relabelled = [
            original for original, role in zip(input_roles, roles) if original != role
        ]
        cost = sum(
            rules.relabel if original else rules.naming for original in relabelled
        )
        cost += rules.merge * part["n_merged"] + rules.insert * part["n_inserted"]
        return part | {"n_relabelled": len(relabelled), "cost": cost}

    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            rows = batch.slice(start, ROWS_PER_SLICE)
            columns = (rows[name].to_pylist() for name in ("turns", "entry", "exit"))
            rendered = pa.array(list(map(repair_part, *columns)), RENDERED_TYPE)
            yield rows.select(["conv_id", "part"]).append_column("rendered", rendered)

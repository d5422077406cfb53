"""Data mixture planning: compute per-source targets and allocate words to meet them."""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

type Source = str | None
type Pattern = tuple[Source, ...]


def compute_source_targets(
    limits: Mapping[Source, int], weights: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Split a total by weight, capping each source at its limit and redistributing the excess.

    Sources without a positive weight get a target of 0.
    """
    shares = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    targets = dict.fromkeys(limits, 0.0)
    for source in sorted(shares, key=lambda source: limits[source] / shares[source]):
        target = min(remaining * shares[source] / remaining_weight, limits[source])
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def allocate_words(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate words from each membership pattern to its sources using min-cost flow.

    Each pattern supplies its size once per pass, with the cost per word rising on every pass, and
    each source's demand is its quota. Only supply has a cost, so the shortest augmenting path
    always starts in the earliest pass that can still reach an unmet quota. Successive shortest
    paths therefore fill as much of the quotas as possible and minimize any convex cost function.
    """
    network = _FlowNetwork(sizes)
    demand = dict(quotas)
    for _ in range(max_repeats):
        network.open_next_pass()
        for source in quotas:
            while demand[source] > 0 and (
                words := network.augment(source, demand[source])
            ):
                demand[source] -= words
    return network.flow


class _FlowNetwork:
    """Tracks the flow from patterns to sources and each pattern's residual capacity in words."""

    def __init__(self, sizes: Mapping[Pattern, int]) -> None:
        self.sizes = sizes
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self.spare = dict.fromkeys(sizes, 0)
        self.patterns_of: dict[Source, list[Pattern]] = defaultdict(list)
        for pattern in sorted(sizes, key=len, reverse=True):
            for source in pattern:
                self.patterns_of[source].append(pattern)
        self.untapped: dict[Source, list[Pattern]] = {}
        self.cut_off: set[Source] = set()

    def open_next_pass(self) -> None:
        for pattern, size in self.sizes.items():
            self.spare[pattern] += size
        self.untapped = {
            source: list(patterns) for source, patterns in self.patterns_of.items()
        }
        self.cut_off.clear()

    def augment(self, target: Source, max_words: int) -> int:
        """Push up to ``max_words`` to ``target`` along one augmenting path; return the amount."""
        # next_hop[s] = (p, t): s can transfer its words from p to t if it receives replacements.
        next_hop: dict[Source, tuple[Pattern, Source] | None] = {target: None}
        queue = deque([target])
        while queue:
            source = queue.popleft()
            if supplier := self._supplier_of(source):
                return self._push(supplier, source, max_words, next_hop)
            for pattern in self.patterns_of[source]:
                for neighbor, words in self.flow[pattern].items():
                    if (
                        words
                        and neighbor not in next_hop
                        and neighbor not in self.cut_off
                    ):
                        next_hop[neighbor] = (pattern, source)
                        queue.append(neighbor)
        self.cut_off.update(next_hop)
        return 0

    def _supplier_of(self, source: Source) -> Pattern | None:
        """Return the source's least-shared pattern with residual capacity, if any."""
        patterns = self.untapped.get(source, [])
        while patterns and not self.spare[patterns[-1]]:
            patterns.pop()
        return patterns[-1] if patterns else None

    def _push(
        self, supplier: Pattern, start: Source, max_words: int, next_hop: dict
    ) -> int:
        path, donor = [], start
        while next_hop[donor] is not None:
            pattern, recipient = next_hop[donor]
            path.append((self.flow[pattern], donor, recipient))
            donor = recipient
        words = min(
            max_words, self.spare[supplier], *(flows[donor] for flows, donor, _ in path)
        )
        self.spare[supplier] -= words
        self.flow[supplier][start] += words
        for flows, donor, recipient in path:
            flows[donor] -= words
            flows[recipient] += words
        return words

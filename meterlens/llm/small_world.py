"""A hierarchical navigable small-world graph over the vectors of one shard.

Nodes are ordered by level, so each layer holds the first so many of them. All
steps work on many nodes or queries at once: a search walks along the links of
all queries' best unvisited nodes in lockstep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LINKS, BUILD_BEAM, BATCH = 16, 48, 512
QUERIES = 2048  # searched for at a time
CELLS = 1 << 26  # bytes for what is known of queries and nodes at a time


class SmallWorld:
    """Finds vectors of high cosine similarity; ``vectors`` has no null, zero or non-finite row."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        exact = vectors.astype(np.float64)
        self.unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
        self.rough = self.unit.astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > LINKS * 4:
            sizes.append(sizes[-1] // LINKS)
        self.layers = layers or [np.full((n, LINKS * (2 if k == 0 else 1)), -1, dtype=np.int32) for k, n in enumerate(sizes)]
        if layers is None:
            self._insert_all()

    def _insert_all(self) -> None:
        done = 0
        while done < len(self.rough):
            size = min(BATCH, max(1, done), len(self.rough) - done)  # a batch is never larger than what is there
            batch = np.arange(done, done + size)
            found = self.search(self.rough[batch], BUILD_BEAM, done) if done else None
            for layer in self.layers:
                own = batch[batch < len(layer)]
                if len(own) and found is not None:
                    near = np.where(found[0][: len(own)] < min(done, len(layer)), found[0][: len(own)], -1)
                    self._link(layer, own, near)
            done += size

    def _link(self, layer: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> None:
        """Link new nodes with some of those near to them, both ways."""
        layer[nodes] = chosen = self._spread(nodes, near, layer.shape[1])
        target, source = chosen.reshape(-1), np.repeat(nodes, layer.shape[1])
        target, source = target[target >= 0], source[target >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", self.rough[source], self.rough[target]), target))
        target, source = target[order], source[order]
        changed, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        added = np.full((len(changed), layer.shape[1]), -1, dtype=np.int32)
        nearest = rank < layer.shape[1]
        added[np.searchsorted(changed, target[nearest]), rank[nearest]] = source[nearest]
        layer[changed] = self._spread(changed, np.concatenate([layer[changed], added], axis=1), layer.shape[1])

    def _spread(self, nodes: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """For each node ``count`` of those near: first any that is nearer to it than to one taken before, then the nearest."""
        alike = np.einsum("nkd,nd->nk", self.rough[near], self.rough[nodes])
        alike[near < 0] = -2
        order = np.argsort(-alike, axis=1, kind="stable")
        near, alike = np.take_along_axis(near, order, 1), np.take_along_axis(alike, order, 1)
        between = self.rough[near] @ self.rough[near].transpose(0, 2, 1)
        taken = np.zeros(near.shape, dtype=bool)
        for k in range(near.shape[1]):
            hidden = (taken & (between[:, k] > alike[:, k, None])).any(axis=1)
            taken[:, k] = ~hidden & (near[:, k] >= 0) & (taken.sum(axis=1) < count)
        last = np.argsort(~taken, axis=1, kind="stable")[:, :count]
        found = np.take_along_axis(near, last, 1)
        return np.pad(found, ((0, 0), (0, count - found.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int, limit: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, rough similarities) of the ``beam`` best nodes found for each query, -1 where there are fewer."""
        limit = len(self.rough) if limit is None else limit
        chunk, found = max(1, CELLS // len(self.rough)), []
        for own in (queries[k : k + chunk] for k in range(0, len(queries), chunk)):
            entry = np.zeros((len(own), 1), dtype=np.int32)
            for level in range(len(self.layers) - 1, -1, -1):
                width = beam if level == 0 or limit < len(self.rough) else 4
                entry, alike = self._walk(self.layers[level], own, entry, min(width, limit))
            found.append((entry, alike))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes of a layer from the entries on; each node is looked at once per query, so every walk ends."""
        count, known = len(queries), min(entry.shape[1], beam)
        nodes, alike = np.full((count, beam), -1, dtype=np.int32), np.full((count, beam), -2, dtype=np.float32)
        nodes[:, :known] = entry[:, :known]
        alike[:, :known] = np.einsum("qkd,qd->qk", self.rough[entry[:, :known]], queries)
        alike[nodes < 0] = -2
        seen = np.zeros((count, len(layer) + 1), dtype=bool)
        seen[:, -1] = True  # stands for no node
        seen[np.arange(count)[:, None], nodes] = True
        fresh = nodes >= 0
        active = np.arange(count)
        while len(active):
            best = np.where(fresh[active], alike[active], -3).argmax(axis=1)
            open_ = fresh[active, best]
            active, best = active[open_], best[open_]
            if not len(active):
                break
            fresh[active, best] = False
            step = layer[nodes[active, best]]
            step = np.where(seen[active[:, None], step], -1, step)
            seen[active[:, None], step] = True
            found = np.einsum("qkd,qd->qk", self.rough[step], queries[active])
            found[step < 0] = -2
            all_nodes, all_alike = np.concatenate([nodes[active], step], axis=1), np.concatenate([alike[active], found], axis=1)
            all_fresh = np.concatenate([fresh[active], step >= 0], axis=1)
            keep = np.argpartition(-all_alike, beam - 1, axis=1)[:, :beam]
            nodes[active], alike[active] = np.take_along_axis(all_nodes, keep, 1), np.take_along_axis(all_alike, keep, 1)
            fresh[active] = np.take_along_axis(all_fresh, keep, 1)
        order = np.argsort(-alike, axis=1, kind="stable")
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(alike, order, 1)

    def pairs(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, node) with an exact cosine of ``least`` or more, some queries at a time.

        ``queries`` are of length one, in double precision. A query whose whole
        beam is that similar lies in a large group, whose links may lead past
        some of it; it is compared with the whole shard.
        """
        left = [np.arange(len(queries))]
        if beam < len(self.unit):
            left = []
            for own in np.split(np.arange(len(queries)), range(QUERIES, len(queries), QUERIES)):
                nodes, alike = self.search(queries[own].astype(np.float32), beam)
                near = alike >= least - 1e-5
                full = near.all(axis=1)
                left.append(own[full])
                query, place = np.nonzero(near & ~full[:, None])
                query, node = own[query], nodes[query, place]
                exact = np.einsum("nd,nd->n", queries[query], self.unit[node]) >= least
                yield query[exact], node[exact]
        rows, chunk = np.concatenate(left), max(1, CELLS // 8 // len(self.unit))
        for own in (rows[k : k + chunk] for k in range(0, len(rows), chunk)):
            query, node = np.nonzero(queries[own] @ self.unit.T >= least)
            yield own[query], node

    def audited_beam(self, least: float, target: float = 0.99, sample: int = 300, beam: int = 16) -> int:
        """The narrowest beam, doubled from ``beam`` on, that finds the share ``target`` of similar vectors.

        Two samples must both reach it: vectors of the shard, whose match with
        themselves doesn't count, and made-up ones just similar enough to a
        vector of the shard, so there is something to find in any shard.
        """
        own = np.unique(np.linspace(0, len(self.unit) - 1, sample).astype(int))
        near = self.unit[own]
        aside = np.random.default_rng(0).normal(size=near.shape)
        aside -= np.einsum("nd,nd->n", aside, near)[:, None] * near
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        cosine = min(1, least + 0.01)
        moved = cosine * near + np.sqrt(1 - cosine**2) * aside
        queries = np.concatenate([near, moved / np.linalg.norm(moved, axis=1, keepdims=True)])
        itself = np.append(own, np.full(len(own), -1))

        def found(width: int) -> np.ndarray:
            total = np.zeros(2, dtype=np.int64)
            for query, node in self.pairs(queries, least, width):
                total += np.bincount(query[node != itself[query]] // len(own), minlength=2)
            return total

        true = found(len(self.unit))
        while beam < len(self.unit) and (found(beam) < target * true).any():
            beam *= 2
        return beam

"""Molecules as Spark tables: SMILES validation, atoms, bonds, rings, atom neighbourhoods and
circular fingerprints.

Structure strings reach Python in Arrow batches. Each string is read by itself; everything that follows
is computed for all atoms of a batch at once. A molecule needs nothing but its own row, so no step shuffles or joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from molforge.functions import smiles as S
from molforge.session import ship_package

VALIDATION_REASONS = ["empty", "unknown_token", "unbalanced_branch", "unpaired_ring_label",
                      "excess_valence"]
#: Molecules whose atoms are worked on at the same time.
MOLECULES = 2_000
#: Bond orders in the order of their names, and what each counts in a sum of bonds.
ORDERS, ORDER_SUMS = ["aromatic", "double", "single", "triple"], np.array([1, 2, 1, 3])
#: An unwritten bond (-1) is aromatic between two aromatic atoms and single otherwise.
_ORDER_OF_SIGN = {"": -1, ":": 0, "=": 1, "-": 2, "/": 2, "\\": 2, "#": 3}
#: Usual valences by element and aromaticity, least first: the first that holds an atom's bonds counts.
_USUAL = {("C", True): (3,), ("N", True): (2, 3), ("P", True): (2, 3), ("B", True): (2, 3), ("O", True): (2,), ("S", True): (2,),
          ("C", False): (4,), ("B", False): (3,), ("N", False): (3, 5), ("P", False): (3, 5), ("O", False): (2,), ("S", False): (2, 4, 6)}


class Molecules:
    """The valid molecules among some strings. Atoms are numbered through all of them.

    ``row`` tells each molecule's string, ``size`` its number of atoms, ``place`` each atom's number within its molecule.
    """

    def __init__(self, texts: list[str | None]):
        read = [S.read_structure(text) for text in texts]
        self.reasons = [m if isinstance(m, str) else None for m in read]
        self.row = np.array([i for i, reason in enumerate(self.reasons) if reason is None], np.int64)
        self.molecules = [read[i] for i in self.row]
        self.size = np.array([len(m.atoms) for m in self.molecules], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.molecule = np.repeat(np.arange(len(self.size)), self.size)
        self.place = np.arange(len(self.molecule)) - self.start[self.molecule]
        kinds: dict[str, int] = {}
        self.kind = np.array([kinds.setdefault(token, len(kinds)) for m in self.molecules for token in m.atoms], np.int64)
        self.atoms = [S.read_atom(token) for token in kinds]  # described once per kind
        self._read_bonds()

    def _read_bonds(self) -> None:
        parents = np.array([p for m in self.molecules for p in m.parents], np.int64)
        signs = np.array([_ORDER_OF_SIGN[s] for m in self.molecules for s in m.signs], np.int64)
        chained = np.flatnonzero(parents >= 0)
        closed = np.array([(a + start, b + start, _ORDER_OF_SIGN[s]) for m, start in zip(self.molecules, self.start) for a, b, s in m.closures], np.int64).reshape(-1, 3)
        self.src = np.append(parents[chained] + self.start[self.molecule[chained]], closed[:, 0])
        self.dst = np.append(chained, closed[:, 1])
        aromatic = self.described("aromatic", bool)
        order = np.append(signs[chained], closed[:, 2])
        self.order = np.where(order >= 0, order, np.where(aromatic[self.src] & aromatic[self.dst], 0, 2))
        self.closure = np.arange(len(self.src)) >= len(chained)

    def described(self, name: str, kind: type, missing: int = 0) -> np.ndarray:
        """One property of every atom."""
        values = [getattr(a, name) for a in self.atoms]
        return np.array([missing if v is None else v for v in values], kind)[self.kind]

    @cached_property
    def ring_bonds(self) -> np.ndarray:
        """How many of each atom's bonds lie on a ring."""
        ends = [a + start for m, start in zip(self.molecules, self.start) if m.closures for bond in S.ring_bonds(m) for a in bond]
        return np.bincount(np.array(ends, np.int64), minlength=len(self.kind))

    @cached_property
    def ends(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both ends of every bond: the atom, its neighbour and the order, sorted by atom."""
        atom, other = np.append(self.src, self.dst), np.append(self.dst, self.src)
        by_atom = np.argsort(atom, kind="stable")
        return atom[by_atom], other[by_atom], np.append(self.order, self.order)[by_atom]

    def hydrogens(self, orders: np.ndarray) -> np.ndarray:
        """Hydrogens as written, or as many as an atom's usual valence leaves beside bonds of these ``orders``."""
        halogens = ("F", "Cl", "Br", "I")
        usual = [_USUAL.get((a.element, a.aromatic)) or _USUAL.get((a.element, False)) or (int(a.element in halogens),) for a in self.atoms]
        low, middle, high = np.array([(*u, u[-1], u[-1])[:3] for u in usual], np.int64).reshape(-1, 3)[self.kind].T
        written = self.described("explicit_h", np.int64, -1)
        return np.where(written >= 0, written, np.maximum(np.where(orders <= low, low, np.where(orders <= middle, middle, high)) - orders, 0))


# -- circular fingerprints ------------------------------------------------------
# Atom ids are xxHash64 values, chained over the properties, so that bits stay comparable with those already stored.

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def chain_hash(seed: np.ndarray, parts: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """xxHash64 of under 32 bytes for each seed. They come as (width, values): parts of 8, 4 or 1 bytes, widest first."""
    h = seed + _P5 + np.uint64(sum(width for width, _ in parts))
    for width, value in parts:
        if width == 8:
            h = _turn(h ^ (_turn(value * _P2, 31) * _P1), 27) * _P1 + _P4
        elif width == 4:
            h = _turn(h ^ (value * _P1), 23) * _P2 + _P3
        else:
            h = _turn(h ^ (value * _P5), 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def _hash_int(seed: np.ndarray, value: np.ndarray) -> np.ndarray:
    return chain_hash(seed, [(4, value.astype(np.uint32).astype(np.uint64))])


def _hash_long(seed: np.ndarray, value: np.ndarray) -> np.ndarray:
    return chain_hash(seed, [(8, value.astype(np.uint64))])


def _hash_text(seed: np.ndarray, text: str) -> np.ndarray:
    data, parts = text.encode(), []
    while data:
        width = next(w for w in (8, 4, 1) if len(data) >= w)
        parts.append((width, np.array([int.from_bytes(data[:width], "little")], np.uint64)))
        data = data[width:]
    return chain_hash(seed, parts)


def circular_ids(m: Molecules, radius: int) -> list[np.ndarray]:
    """The id of every atom's surroundings, for each radius from 0.

    Round 0 hashes each atom's own properties; round k hashes its id of round k-1 with the sorted bond orders
    and ids of its neighbours. So an id depends only on the surroundings within k bonds, never on atom order.
    """
    atom, other, order = m.ends
    seed, n = np.array([42], np.uint64), len(m.kind)
    bonds, orders = np.bincount(atom, minlength=n), np.bincount(atom, ORDER_SUMS[order], minlength=n).astype(np.int64)
    ids = np.array([_hash_text(seed, a.element)[0] for a in m.atoms], np.uint64)[m.kind]
    for name in ("aromatic", "charge", "isotope"):
        ids = _hash_int(ids, m.described(name, np.int64))
    ids = _hash_int(_hash_long(_hash_long(ids, bonds), m.hydrogens(orders)), m.ring_bonds > 0)
    found, first = [ids], np.cumsum(bonds) - bonds
    for k in range(1, radius + 1):
        near = found[-1][other]
        ranked = np.lexsort((near.view(np.int64), order, atom))
        ids = _hash_long(_hash_int(seed, np.array([k])), found[-1])
        for i in range(bonds.max(initial=0)):  # the i-th neighbour of all atoms that have one
            have = np.flatnonzero(bonds > i)
            end = ranked[first[have] + i]
            for code, name in enumerate(ORDERS):
                chosen = order[end] == code
                ids[have[chosen]] = _hash_long(_hash_text(ids[have[chosen]], name), near[end[chosen]])
        found.append(ids)
    return found


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def _among(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[at] == keys


def atom_surroundings(m: Molecules, radius: int) -> tuple[np.ndarray, dict]:
    """For each radius and atom, the atoms within it: pairs of atoms, widened by one bond at a time."""
    (atom, other, _), n = m.ends, max(1, len(m.kind))
    degree = np.bincount(atom, minlength=len(m.kind))
    first, every = np.cumsum(degree) - degree, np.arange(len(m.kind))
    pairs, sizes, members, bonds = every * n + every, [], [], []
    for r in range(radius + 1):
        centre, member = pairs // n, pairs % n
        steps = np.repeat(np.arange(len(pairs)), degree[member])  # each pair with every bond of its member
        end = np.arange(len(steps)) - (np.cumsum(degree[member]) - degree[member])[steps] + first[member[steps]]
        reached = centre[steps] * n + other[end]
        inside = (other[end] > member[steps]) & _among(reached, pairs) if len(pairs) else np.zeros(0, bool)
        sizes.append(np.bincount(centre, minlength=len(every)))
        members.append(m.place[member])
        bonds.append(np.bincount(centre[steps][inside], minlength=len(every)))
        pairs = np.unique(np.append(pairs, reached))
    return np.tile(m.molecule, radius + 1), {
        "atom_idx": np.tile(m.place, radius + 1), "r": np.repeat(np.arange(radius + 1), len(every)),
        "atoms": _lists(np.concatenate(sizes), np.concatenate(members)), "n_bonds": np.concatenate(bonds)}


def _fingerprints(m: Molecules, radius: int, fp_size: int) -> tuple[np.ndarray, dict]:
    """The ids of all rounds folded into ``fp_size`` bits, sorted within each molecule."""
    bits = np.unique(np.concatenate([m.molecule * fp_size + ids.view(np.int64) % fp_size for ids in circular_ids(m, radius)]))
    return np.arange(len(m.size)), {"on_bits": _lists(np.bincount(bits // fp_size, minlength=len(m.size)), bits % fp_size)}


def _atoms(m: Molecules) -> tuple[np.ndarray, dict]:
    described = {name: pa.array([getattr(a, name) for a in m.atoms], kind).take(pa.array(m.kind)) for name, kind in
                 (("element", pa.string()), ("aromatic", pa.bool_()), ("charge", pa.int32()), ("isotope", pa.int32()), ("explicit_h", pa.int32()))}
    return m.molecule, {"atom_idx": m.place, **described}


def _bonds(m: Molecules) -> tuple[np.ndarray, dict]:
    return m.molecule[m.src], {"src": m.place[m.src], "dst": m.place[m.dst], "order": pa.array(ORDERS).take(pa.array(m.order)), "closure": m.closure}


def _rings(m: Molecules) -> tuple[np.ndarray, dict]:
    return m.molecule, {"atom_idx": m.place, "in_ring": m.ring_bonds > 0, "ring_bonds": m.ring_bonds}


@dataclass
class MoleculeGraphs:
    """Lazy tables derived from one column of structure strings.

    ``validation`` has one row per input row; all others cover valid structures only.
    """

    structs: DataFrame
    id_col: str = "molregno"
    smiles_col: str = "canonical_smiles"

    @cached_property
    def _dealt(self) -> DataFrame:
        """The structures in enough tasks for all cores, as few small files would leave most cores idle.
        Tables of many files are read as they are, without a shuffle."""
        cores = self.structs.sparkSession.sparkContext.defaultParallelism
        return self.structs if len(self.structs.inputFiles()) >= cores else self.structs.repartition(2 * cores)

    def _table(self, columns: str, make: Callable[[Molecules], tuple[np.ndarray, dict]], all_rows: bool = False) -> DataFrame:
        """The id and the ``columns`` that ``make`` gives with the molecule of each row, or with its string for ``all_rows``."""
        ship_package(self.structs.sparkSession)
        rows = self._dealt.select(self.id_col, self.smiles_col)
        schema = T.StructType([rows.schema[self.id_col], *T.StructType.fromDDL(columns)])
        fields = list(to_arrow_schema(schema))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, MOLECULES):
                    ids, texts = batch.slice(start, MOLECULES).columns
                    molecules = Molecules(texts.to_pylist())
                    of, found = make(molecules)
                    made = [(v if isinstance(v, pa.Array) else pa.array(v)).cast(f.type) for v, f in zip(found.values(), fields[1:])]
                    yield pa.record_batch([ids.take(pa.array(of if all_rows else molecules.row[of])), *made], [f.name for f in fields])

        return rows.mapInArrow(read, schema)

    @cached_property
    def validation(self) -> DataFrame:
        """Valid flag and first failing reason per input row."""
        return self._table("valid boolean, reason string", lambda m: (np.arange(len(m.reasons)), {
            "valid": np.array([r is None for r in m.reasons], bool), "reason": pa.array(m.reasons, pa.string())}), all_rows=True)

    @cached_property
    def atoms(self) -> DataFrame:
        """One row per atom of each valid structure, in order of appearance."""
        return self._table("atom_idx int, element string, aromatic boolean, charge int, isotope int, explicit_h int", _atoms)

    @cached_property
    def bonds(self) -> DataFrame:
        """One row per bond of each valid structure, ``src < dst``."""
        return self._table("src int, dst int, order string, closure boolean", _bonds)

    @cached_property
    def rings(self) -> DataFrame:
        """How many of each atom's bonds lie on a ring, and whether any does."""
        return self._table("atom_idx int, in_ring boolean, ring_bonds int", _rings)

    def neighbourhoods(self, radius: int = 2) -> DataFrame:
        """For each atom and r in 0..radius, the atoms within r bonds and the number of bonds among them."""
        return self._table("atom_idx int, r int, atoms array<int>, n_bonds int", lambda m: atom_surroundings(m, radius))

    def fingerprints(self, radius: int = 2, fp_size: int = 1024) -> DataFrame:
        """Circular fingerprint per valid structure as sorted on-bit positions."""
        return self._table("on_bits array<int>", lambda m: _fingerprints(m, radius, fp_size))

"""Structure queries against a direct, single-process reading of the same strings."""

import re
import time

import pytest
from pyspark.sql import functions as F

from molforge.operators.chemistry import MOLECULES, MoleculeGraphs, Molecules, atom_surroundings, circular_ids

TOKEN = re.compile(r"\[[^\]]+\]|Br|Cl|[BCNOPSFIbcnops*]|%\d\d|\d|[-=#:/\\.()]")
LIMITS = {"B": 3, "C": 4, "N": 3, "O": 2, "P": 5, "S": 6, "F": 1, "Cl": 1, "Br": 1, "I": 1,
          "b": 3, "c": 3, "n": 3, "p": 3, "o": 2, "s": 2}
ORDER = {"#": 3, "=": 2}


def parse(s):
    """(reason, atoms, bonds) by a plain left-to-right walk."""
    if s is None or s == "":
        return "empty", None, None
    toks = TOKEN.findall(s)
    if "".join(toks) != s:
        return "unknown_token", None, None
    atoms, bonds, stack, prev, bond, open_rings = [], [], [], None, None, {}
    last_kind = None
    for t in toks:
        if t == "(":
            if last_kind not in ("atom", "ring", "close"):
                return "unbalanced_branch", None, None
            stack.append(prev)
            last_kind = "open"
        elif t == ")":
            if not stack:
                return "unbalanced_branch", None, None
            prev = stack.pop()
            last_kind = "close"
        elif t == ".":
            prev, last_kind = None, "dot"
        elif t in "-=#:/\\":
            bond = t
        elif re.fullmatch(r"%\d\d|\d", t):
            label = int(t.lstrip("%"))
            if label in open_rings:
                a, b0 = open_rings.pop(label)
                if a != prev:
                    bonds.append((a, prev, b0 or bond))
            else:
                open_rings[label] = (prev, bond)
            bond, last_kind = None, "ring"
        else:
            idx = len(atoms)
            atoms.append(t)
            if prev is not None:
                bonds.append((prev, idx, bond))
            prev, bond, last_kind = idx, None, "atom"
    if stack:
        return "unbalanced_branch", None, None
    if open_rings:
        return "unpaired_ring_label", None, None
    used = [0] * len(atoms)
    for a, b, sym in bonds:
        used[a] += ORDER.get(sym, 1)
        used[b] += ORDER.get(sym, 1)
    for t, u in zip(atoms, used):
        if t in LIMITS and u > LIMITS[t]:
            return "excess_valence", None, None
    return None, atoms, bonds


def ring_bond_count(n, bonds):
    edges = [(min(a, b), max(a, b)) for a, b, _ in bonds]
    counts = [0] * n
    for i, (a, b) in enumerate(edges):
        rest = edges[:i] + edges[i + 1:]
        adj = {}
        for x, y in rest:
            adj.setdefault(x, set()).add(y)
            adj.setdefault(y, set()).add(x)
        seen, todo = {a}, [a]
        while todo:
            v = todo.pop()
            for w in adj.get(v, ()):
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        if b in seen:
            counts[a] += 1
            counts[b] += 1
    return counts


# Made-up structure strings covering branches, rings, salts, brackets and each fault.
SAMPLES = [
    "CCO", "c1ccccc1", "CC(=O)Oc1ccccc1C(=O)O", "C1CC2CCC1C2", "[Na+].[Cl-]", "CC(C)(C)N",
    "C(C", "CC)", "C1CC", "C=C=C=C", "C(=O)(=O)=O", "N#N", "CC(N)(O)(F)Cl", "[13CH3]C", "C%10CC%10",
    "c1ccc2ccccc2c1", "OC(=O)C1CC1.Cl", "C/C=C/C", "CC(C)(C)(C)C", "", None, "C Q", "(C)C", "C.C",
    "[NH4+]", "C12CC1CC2", "O=S(=O)(O)O", "Brc1ccc(Cl)cc1", "C1CC1C1CC1", "[Fe++]", "C11",
]


@pytest.fixture(scope="module")
def graphs(spark):
    rows = [(i, s) for i, s in enumerate(SAMPLES)]
    df = spark.createDataFrame(rows, "molregno long, canonical_smiles string")
    return MoleculeGraphs(df, "molregno", "canonical_smiles")


def test_validation(graphs):
    got = {r["molregno"]: r["reason"] for r in graphs.validation.collect()}
    want = {i: parse(s)[0] for i, s in enumerate(SAMPLES)}
    assert got == want


def test_atoms_and_bonds(graphs):
    atoms = {}
    for r in graphs.atoms.collect():
        atoms.setdefault(r["molregno"], []).append((r["atom_idx"], r["element"], r["aromatic"]))
    bonds = {}
    for r in graphs.bonds.collect():
        bonds.setdefault(r["molregno"], set()).add((r["src"], r["dst"]))
    for i, s in enumerate(SAMPLES):
        reason, a, b = parse(s)
        if reason is not None:
            assert i not in atoms
            continue
        want_atoms = [(k, t if t.startswith("[") else t[0].upper() + t[1:], t[0].islower()) for k, t in enumerate(a)]
        got_atoms = sorted(atoms.get(i, []))
        assert [x[0] for x in got_atoms] == [x[0] for x in want_atoms]
        for (k, el, ar), (_, wel, war) in zip(got_atoms, want_atoms):
            if not wel.startswith("["):
                assert (el, ar) == (wel, war), s
        assert bonds.get(i, set()) == {(min(x, y), max(x, y)) for x, y, _ in b}, s


def test_ring_atoms(graphs):
    got = {}
    for r in graphs.rings.collect():
        got[(r["molregno"], r["atom_idx"])] = r["ring_bonds"]
    for i, s in enumerate(SAMPLES):
        reason, a, b = parse(s)
        if reason is not None:
            continue
        want = ring_bond_count(len(a), b)
        assert [got[(i, k)] for k in range(len(a))] == want, s


def test_bracket_attributes(spark):
    df = spark.createDataFrame([(1, "[13CH3+][O-].[Fe+3][2H]")], "molregno long, canonical_smiles string")
    rows = sorted(MoleculeGraphs(df).atoms.collect(), key=lambda r: r["atom_idx"])
    assert [(r["element"], r["charge"], r["isotope"], r["explicit_h"]) for r in rows] == [
        ("C", 1, 13, 3), ("O", -1, None, 0), ("Fe", 3, None, 0), ("H", 0, 2, 0)]


def test_neighbourhoods_match_breadth_first_search(graphs):
    nb = graphs.neighbourhoods(2).collect()
    by = {(r["molregno"], r["atom_idx"], r["r"]): (r["atoms"], r["n_bonds"]) for r in nb}
    for i, s in enumerate(SAMPLES):
        reason, a, b = parse(s)
        if reason is not None:
            continue
        adj = {k: set() for k in range(len(a))}
        edges = {(min(x, y), max(x, y)) for x, y, _ in b}
        for x, y in edges:
            adj[x].add(y)
            adj[y].add(x)
        for k in range(len(a)):
            dist, frontier = {k: 0}, [k]
            for r in range(1, 3):
                frontier = [w for v in frontier for w in adj[v] if w not in dist]
                for w in frontier:
                    dist.setdefault(w, r)
            for r in range(3):
                members = sorted(v for v, d in dist.items() if d <= r)
                n_bonds = sum(1 for x, y in edges if x in members and y in members)
                assert by[(i, k, r)] == (members, n_bonds), (s, k, r)


def test_fingerprint_ignores_atom_order(spark):
    # The same made-up molecules written from different starting atoms.
    df = spark.createDataFrame([(1, "CCO"), (2, "OCC"), (3, "c1ccccc1O"), (4, "Oc1ccccc1")],
                               "molregno long, canonical_smiles string")
    fps = {r["molregno"]: r["on_bits"] for r in MoleculeGraphs(df).fingerprints(2, 1024).collect()}
    assert fps[1] == fps[2] and fps[3] == fps[4] and fps[1] != fps[3]
    assert all(0 <= b < 1024 for v in fps.values() for b in v)


def test_atom_ids_are_the_hashes_that_spark_gives(spark):
    # Ethanol, made up of properties and neighbours by hand: element, aromatic, charge, isotope, bonds, hydrogens, in a ring.
    atoms = [("C", 1, 3), ("C", 2, 2), ("O", 1, 1)]
    hashed = lambda *values: spark.range(1).select(F.xxhash64(*values)).first()[0]
    first = [hashed(F.lit(e), F.lit(False), F.lit(0), F.lit(0), F.lit(n).cast("long"), F.lit(h).cast("long"), F.lit(False)) for e, n, h in atoms]
    near = [[first[1]], sorted([first[0], first[2]]), [first[1]]]
    second = [hashed(F.lit(1), F.lit(i).cast("long"), F.array(*[F.struct(F.lit("single"), F.lit(x).cast("long")) for x in n])) for i, n in zip(first, near)]
    got = circular_ids(Molecules(["CCO"]), 1)
    assert [ids.view("int64").tolist() for ids in got] == [first, second]


def test_a_molecule_takes_far_less_than_a_millisecond():
    texts = [s for s in SAMPLES if s and parse(s)[0] is None] * 500
    start = time.process_time()
    for a in range(0, len(texts), MOLECULES):
        circular_ids(Molecules(texts[a:a + MOLECULES]), 2)
    assert time.process_time() - start < 0.0003 * len(texts)


def test_neighbourhoods_of_an_atom_take_far_less_than_a_millisecond():
    texts = [s for s in SAMPLES if s and parse(s)[0] is None] * 500
    start = time.process_time()
    atoms = 0
    for a in range(0, len(texts), MOLECULES):
        molecules = Molecules(texts[a:a + MOLECULES])
        of, found = atom_surroundings(molecules, 2)
        assert len(of) == len(found["atoms"]) == 3 * molecules.size.sum()
        atoms += molecules.size.sum()
    assert time.process_time() - start < 0.0001 * atoms

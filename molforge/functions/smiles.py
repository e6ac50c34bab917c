"""Reading SMILES: the atoms and bonds that a structure string describes.

One walk over the tokens of a string keeps the open branches and ring labels. It knows nothing of
elements; these are read once per distinct atom token, of which even large tables have few.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

# Tokens: bracket atom, two-letter halogens, organic-subset atoms (upper case aliphatic,
# lower case aromatic), two-digit ring label, one-digit ring label, bond and structure signs.
TOKEN = re.compile(r"\[[^\]]+\]|Br|Cl|[BCNOPSFIbcnops*]|%\d\d|\d|[-=#:/\\.()]", re.ASCII)
# Bracket atom: isotope, symbol, chirality, hydrogen count, charge signs, atom class.
BRACKET = re.compile(r"\[([0-9]*)([A-Z][a-z]?|[a-z][a-z]?|\*)"
                     r"(@{0,2}(?:TH[12]|AL[12]|SP[1-3]|TB[0-9]{1,2}|OH[0-9]{1,2})?)"
                     r"(H[0-9]*)?((?:[+-][0-9]*)*)(:[0-9]+)?\]")

# Largest bond-order sum allowed for an atom written without brackets.
VALENCE_LIMITS = {
    "B": 3, "C": 4, "N": 3, "O": 2, "P": 5, "S": 6, "F": 1, "Cl": 1, "Br": 1, "I": 1,
    "b": 3, "c": 3, "n": 3, "p": 3, "o": 2, "s": 2,
}
# Order count used by the valence test: double 2, triple 3, everything else 1.
BOND_VALENCE = {"=": 2, "#": 3}
_SIGNS, _LABELS = frozenset("-=#:/\\"), frozenset("%0123456789")


class Atom(NamedTuple):
    element: str
    aromatic: bool
    charge: int
    isotope: int | None
    explicit_h: int | None


class Molecule(NamedTuple):
    """``atoms`` as written, the atom that each one follows (or -1) with the ``signs`` of these bonds (or ""), and the
    bonds that ring labels close, as (earlier atom, later atom, sign)."""

    atoms: list[str]
    parents: list[int]
    signs: list[str]
    closures: list[tuple[int, int, str]]


@lru_cache(maxsize=10_000)
def read_atom(token: str) -> Atom:
    if not token.startswith("["):
        return Atom(token[0].upper() + token[1:], token[0].islower(), 0, None, None)
    if not (found := BRACKET.fullmatch(token)):
        symbol = re.match(r"\[[0-9]*([A-Za-z*][a-z]?)|", token)[1] or ""
        return Atom(symbol[:1].upper() + symbol[1:], symbol[:1].islower(), 0, None, 0)
    isotope, symbol, _, hydrogens, charge, _ = found.groups()
    signs = re.findall(r"([+-])([0-9]*)", charge)  # '++' is 2, '-3' is -3
    return Atom(symbol[0].upper() + symbol[1:], symbol[0].islower(), sum(int(sign + (size or "1")) for sign, size in signs),
                int(isotope) if isotope else None, int(hydrogens[1:9] or 1) if hydrogens else 0)


def read_structure(smiles: str | None) -> Molecule | str:
    """The molecule that a string describes, or why it is invalid."""
    if not smiles:
        return "empty"
    tokens = TOKEN.findall(smiles)
    if sum(map(len, tokens)) != len(smiles):
        return "unknown_token"
    found = atoms, parents, signs, closures = Molecule([], [], [], [])
    at, sign, opens, branches, labels = -1, "", False, [], {}  # opens: whether a branch may open here
    for token in tokens:
        if token in _SIGNS:
            sign, opens = token, False
            continue
        if token == "(":
            if not opens:
                return "unbalanced_branch"
            branches.append(at)
            opens = False
        elif token == ")":
            if not branches:
                return "unbalanced_branch"
            at, opens = branches.pop(), True
        elif token == ".":
            at, opens = -1, False
        elif token[0] in _LABELS:
            label, last, opens = int(token.lstrip("%")), len(atoms) - 1, True
            if label not in labels:
                labels[label] = last, sign
            else:
                first, other = labels.pop(label)
                if 0 <= first != last:
                    closures.append((first, last, max(other, sign)))
        else:
            atoms.append(token)
            parents.append(at)
            signs.append(sign)
            at, opens = len(atoms) - 1, True
        sign = ""
    if branches:
        return "unbalanced_branch"
    if labels:
        return "unpaired_ring_label"
    return "excess_valence" if _overloaded(found) else found


def _overloaded(molecule: Molecule) -> bool:
    """Whether an atom has more bonds than its limit."""
    left = [VALENCE_LIMITS.get(token, 1_000_000) for token in molecule.atoms]
    for i, (parent, sign) in enumerate(zip(molecule.parents, molecule.signs)):
        if parent >= 0:
            order = BOND_VALENCE.get(sign, 1)
            left[i] -= order
            left[parent] -= order
    for a, b, sign in molecule.closures:
        order = BOND_VALENCE.get(sign, 1)
        left[a] -= order
        left[b] -= order
    return min(left, default=0) < 0


def ring_bonds(molecule: Molecule) -> set[tuple[int, int]]:
    """The bonds that lie on a ring, as (earlier atom, later atom).

    Chain bonds form a tree, and each closure adds one ring: itself and the way between its atoms in the
    tree. A bond lies on some ring exactly when it lies on one of these. Atoms are numbered along the tree, so
    the way leads from the later atom up to the first one that isn't after the earlier atom, and from that one up to the same place.
    """
    found, parents = set(), molecule.parents
    for first, last, _ in molecule.closures:
        way, at = [(first, last)], last
        while at > first:
            way.append((parents[at], at))
            at = parents[at]
        if at < 0:  # the label joins two pieces
            continue
        stop, at = at, first
        while at > stop:
            way.append((parents[at], at))
            at = parents[at]
        found.update(way)
    return found

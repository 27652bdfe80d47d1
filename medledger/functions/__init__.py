"""Column expressions shared by the operators: text folding, money, digests."""

from medledger.functions.money import MONEY, to_money, mean_half_up
from medledger.functions.text import FOLD_COLLATION, fold, code_points

__all__ = [
    "MONEY", "to_money", "mean_half_up",
    "FOLD_COLLATION", "fold", "code_points",
]

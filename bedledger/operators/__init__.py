"""Generic DataFrame operators, independent of the rule and residence domain logic."""

"""Generic, chain-agnostic DataFrame operators, each designed to tolerate key skew."""

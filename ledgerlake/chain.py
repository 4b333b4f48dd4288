"""Chain-specific constants. To target another chain, only this module needs to change."""

from datetime import datetime

# The chain name used in cross-chain feeds, and the genesis block timestamp.
NAME = "kelm"
GENESIS_TIME = datetime(2025, 3, 1)
MAIN_NETWORK_ID = 0
MAIN_NETWORK_NAME = "mainnet"

# The native coin.
COIN_NAME = "Kelm"
COIN_SYMBOL = "KELM"
COIN_ASSET_ID = "kelm"
COIN_TOKEN_ID = "52017730946118275530field"
COIN_DECIMALS = 6
UNITS_PER_COIN = 10**COIN_DECIMALS

# The chain's built-in programs.
COIN_PROGRAM = "credits.kelm"
TOKEN_PROGRAM = "token_registry.kelm"

# The decentralised exchange (DEX): its name, its program name prefix, and the program that reports trades.
EXCHANGE_NAME = "Vorn Exchange"
EXCHANGE_PROGRAM_PREFIX = "vorn"
EXCHANGE_REPORT_PROGRAM = "vorn_compliance_v1.kelm"

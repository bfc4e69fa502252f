"""Features and reports built on cleaned trades, positions and PnL snapshots."""

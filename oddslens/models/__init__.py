"""Statistical models of wallets, events and markets."""

"""Table upkeep: dated backups, restores, retention purges and storage statistics."""

"""Daily flight operations: turnarounds, connections, congestion and diversions."""

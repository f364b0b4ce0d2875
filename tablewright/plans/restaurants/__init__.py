"""Restaurant menu and salary analytics."""

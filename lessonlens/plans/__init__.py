"""Plans: the lesson metrics wired into reports, and batch entry points."""

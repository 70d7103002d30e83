"""Job orchestration: steps with persisted outcomes, and tables defined by SQL files."""

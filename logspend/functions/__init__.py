"""Column-level building blocks: JSON access, line grammars, time parsing, sampling rolls."""

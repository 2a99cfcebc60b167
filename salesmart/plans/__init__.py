"""Jobs that run operators from input folders: one function per report or table."""

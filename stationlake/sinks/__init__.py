"""Where data goes: table replacement, partition replacement and scratch space."""

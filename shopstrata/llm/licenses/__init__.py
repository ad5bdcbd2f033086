"""Licence recognition by sentences (German, Manabe and Inoue, ASE 2010). Executors run built-in functions only."""

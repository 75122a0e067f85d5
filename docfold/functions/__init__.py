"""Column functions: word tokens, name normal forms, the ru_en term chain, stemmers and
   zone-free timestamp arithmetic."""

"""Load landing files into tables and convert them to other formats."""

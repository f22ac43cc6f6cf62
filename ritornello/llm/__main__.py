from ritornello.cli import discover_commands, main
from ritornello.llm import queries

main(queries=discover_commands(queries))

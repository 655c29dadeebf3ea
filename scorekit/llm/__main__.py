from scorekit.cli import main
from scorekit.llm import jobs

main(modules=[jobs])

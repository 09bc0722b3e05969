from firmatlas.cli import main
from firmatlas.llm import jobs

main(jobs=jobs)

from firmatlas.cli import main

main()

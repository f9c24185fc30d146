from skylag.cli import main

main()
